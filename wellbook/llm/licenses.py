"""Finding licence notices through a positional index of rare words, in built-in functions.

Every licence word gets an IDF from the whole corpus, and each template is indexed under the rarest
words of its key phrases, with their offsets. Such a word at position ``p`` of a document votes for
the template starting at ``p - offset``. Where all of a template's postings vote for the same start,
its key phrases are verified there. Indexed words are mandatory, so the index misses no match.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_join,
    array_repeat,
    array_sort,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from wellbook.llm.license_templates import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    WORD_PATTERN,
    Template,
)
from wellbook.llm.text import ascii_lower, document_key, text_or_empty
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import materialize

_POSTING_SCHEMA = (
    "word string, template int, offset int, length int, vote long, all_votes long"
)
_TERM_TYPE = "struct<word: string, is_key: boolean, idf: double>"
_TEMPLATE_SCHEMA = f"template int, label string, terms array<{_TERM_TYPE}>"


def scan_licenses(
    documents: DataFrame,
    base: Sequence[Template] = PHRASE_TEMPLATES,
    further: Sequence[Template] = NOTICE_TEMPLATES,
    min_score: float = 0.5,
    indexed_words: int = 2,
) -> DataFrame:
    """The licences that each row's text states.

    The columns are ``doc_id``; ``n_words``; ``n_base``, the number of matches of ``base``
    templates; ``first_word`` and ``last_word``, their smallest and largest start, from 0;
    ``base_labels`` and ``labels``, distinct, sorted and comma-joined; and the highest ``score``.

    A text without a match, which includes null and empty ones, has null starts, empty labels and
    score 0. Long texts are scanned whole, and overlapping matches all count. Rows with a null or
    repeated id are each returned, other columns are ignored, and no rows give no rows.

    Args:
        documents: Rows of ``doc_id`` and ``text``.
        base: The templates whose matches are counted and located.
        further: Templates that only add labels.
        min_score: The least IDF-weighted share of a template's words that must be in their place.
        indexed_words: The number of postings per template.
    """
    templates = [*base, *further]
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    worded = documents.select(
        document_key().alias("key"),
        regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    used = array_intersect("words", lit(vocabulary)).alias("used")
    profiles = materialize(
        worded.select("key", size("words").cast("long").alias("n_words"), used)
    )
    idf = _compute_idf(profiles, vocabulary)
    matches = _verify_matches(
        _find_candidate_matches(worded, templates, idf, indexed_words), templates, idf
    )

    def of_base(column: str) -> Column:
        return when(col("template") < len(base), col(column))

    def listed(labels: Column | str) -> Column:
        return array_join(array_sort(collect_set(labels)), ",")

    findings = (
        matches.filter(col("score") >= min_score)
        .groupBy("key")
        .agg(
            count(of_base("start")).alias("n_base"),
            F.min(of_base("start")).cast("long").alias("first_word"),
            F.max(of_base("start")).cast("long").alias("last_word"),
            listed(of_base("label")).alias("base_labels"),
            listed("label").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    report = profiles.join(materialize(findings), "key", "left")
    report = report.select("key.doc_id", "n_words", *findings.drop("key").columns)
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _compute_idf(profiles: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """A positive IDF for each licence word. The vocabulary bounds what is collected."""
    total = profiles.count()
    uses = profiles.select(explode("used").alias("word"))
    holders = dict(uses.groupBy("word").count().collect())
    return {
        word: math.log((total + 1) / (holders.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _find_candidate_matches(
    worded: DataFrame,
    templates: Sequence[Template],
    idf: Mapping[str, float],
    indexed_words: int,
) -> DataFrame:
    """Each ``start`` at which all postings of a ``template`` agree, with the ``passage`` there."""
    postings = []
    for number, template in enumerate(templates):
        words = template.words()
        keys = [
            (-idf[word], offset, word)
            for offset, (word, is_key) in enumerate(words)
            if is_key
        ]
        rarest = sorted(keys)[:indexed_words]
        postings += [
            (word, number, offset, len(words), 1 << place, (1 << len(rarest)) - 1)
            for place, (_, offset, word) in enumerate(rarest)
        ]
    rare = {word for word, *_ in postings}
    reach = max((len(template.words()) for template in templates), default=0)

    # A hit carries only the words around it, so a long text is not copied for each of its hits.
    def hit(word: Column, position: Column) -> Column:
        first = greatest(position - reach, lit(0))
        around = F.slice("words", first + 1, 2 * reach).alias("around")
        found = struct(
            word.alias("word"), position.alias("position"), first.alias("first"), around
        )
        return when(word.isin(rare), found)

    hits = worded.select("key", inline(array_compact(transform("words", hit))))
    votes = hits.join(
        broadcast(create_local_df(worded.sparkSession, postings, _POSTING_SCHEMA)),
        "word",
    )
    start = col("position") - col("offset")
    # Blanks stand for the template's words that would lie before the text.
    blanks = greatest(-start, lit(0))
    inside = F.slice(
        "around", start + blanks - col("first") + 1, col("length") - blanks
    )
    passage = concat(array_repeat(lit(""), blanks), inside).alias("passage")
    places = votes.groupBy(
        "key", "template", start.alias("start"), passage, "all_votes"
    )
    return places.agg(bit_or("vote").alias("votes")).filter("votes = all_votes")


def _verify_matches(
    places: DataFrame, templates: Sequence[Template], idf: Mapping[str, float]
) -> DataFrame:
    """The places that hold all key phrases, with the template's ``label`` and a ``score``."""
    rows = [
        (
            number,
            template.label,
            [(word, is_key, idf[word]) for word, is_key in template.words()],
        )
        for number, template in enumerate(templates)
    ]
    table = create_local_df(places.sparkSession, rows, _TEMPLATE_SCHEMA)

    def weight(terms: str) -> Column:
        return aggregate(terms, lit(0.0), lambda total, term: total + term.idf)

    absent = F.filter(
        "terms", lambda term, offset: ~term.word.eqNullSafe(get("passage", offset))
    )
    return (
        places.join(broadcast(table), "template")
        .withColumn("absent", absent)
        .filter(~exists("absent", lambda term: term.is_key))
        .withColumn("score", 1 - weight("absent") / weight("terms"))
        .select("key", "template", "label", "start", "score")
    )
