"""Entity resolution for wells with several IDs or labels and for misspelled operator names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    last,
    left,
    lit,
    min_by,
    octet_length,
    right,
    sequence,
    sha2,
    struct,
    upper,
    when,
)

from wellbook.columns import with_pushdown_barrier
from wellbook.functions.periods import month_index_to_label, date_to_month_index
from wellbook.functions.text import clean_text, is_unstated, skeleton
from wellbook.operators.components import components_by_shared_key
from wellbook.storage.workspace import materialize

# Shorter names that differ in one character are more likely different companies than typos.
MIN_TYPO_LENGTH = 6

_DIGEST_LENGTH = 64


def label_crosswalk(reports: DataFrame, filings: DataFrame) -> DataFrame:
    """Map reports filed under a well label to the well ID that had the label at the time.

    This is an as-of join. Both sides are first aggregated to one row per label and month, so each
    window partition stays small regardless of how many rows use the label.

    Args:
        reports: Normalised reports whose ``pozo_id`` may be a label (letters and digits).
        filings: The output of ``history.filings``, which has both the label and the well ID.
    """
    label = col("sigla")
    is_label = label.rlike("[0-9]") & label.rlike("[A-Za-z]")
    keys = with_pushdown_barrier(
        reports.select("row_ord", upper("pozo_id").alias("sigla"), "fecha")
    )
    keys_with_month = keys.withColumn("month", date_to_month_index(col("fecha")))
    labelled_reports = materialize(
        keys_with_month.filter(is_label & col("fecha").isNotNull())
    )

    label_history = filings.select(
        clean_text(label).alias("sigla"), "month", "idpozo", "row_ord"
    )
    lookup_keys = labelled_reports.select("sigla", "month", lit(True).alias("asked"))
    timelines = (
        label_history.join(lookup_keys.select("sigla").distinct(), "sigla", "semi")
        .unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy("sigla", "month")
        .agg(
            min_by("idpozo", "row_ord").alias("idpozo"), bool_or("asked").alias("asked")
        )
    )
    assignment = when(col("idpozo").isNotNull(), struct("idpozo", "month"))
    latest_assignment = last(assignment, ignorenulls=True).over(
        Window.partitionBy("sigla").orderBy("month")
    )
    matches = timelines.withColumn("carrier", latest_assignment).filter("asked")
    matches = materialize(matches.select("sigla", "month", "carrier"))
    return labelled_reports.join(matches, ["sigla", "month"], "left").select(
        "row_ord",
        "sigla",
        "fecha",
        "carrier.idpozo",
        (col("month") - col("carrier.month")).alias("meses_atras"),
    )


def well_identity(history: DataFrame) -> DataFrame:
    """Map each well ID to the lowest ID of the same physical well (``pozo_raiz``).

    A renumbered well keeps its label and a relabelled well keeps its ID, so IDs linked by shared
    labels, directly or transitively, are one well. Labels without a digit are ignored as
    placeholders.
    """
    label = clean_text(col("sigla"))
    id_label_pairs = (
        history.filter(col("idpozo").isNotNull()).select("idpozo", "sigla").distinct()
    )
    memberships = materialize(
        id_label_pairs.select(
            col("idpozo").alias("node"), when(label.rlike("[0-9]"), label).alias("key")
        )
    )
    component_members = _with_component(
        memberships, components_by_shared_key(memberships)
    )
    wells = component_members.groupBy("component").agg(
        F.min("node").alias("pozo_raiz"),
        count_distinct("node").alias("numeros"),
        count_distinct("key").alias("siglas"),
    )
    well_ids = component_members.select(
        col("node").alias("idpozo"), "component"
    ).distinct()
    return well_ids.join(materialize(wells), "component").drop("component")


def renumbered_new_wells(filings: DataFrame, identities: DataFrame) -> DataFrame:
    """Count the well IDs first seen in each month, split into new and renumbered wells.

    Args:
        filings: The output of ``history.filings``.
        identities: The output of ``well_identity``.
    """
    first_month = F.min("month").alias("month")
    id_starts = filings.groupBy("idpozo").agg(first_month)
    well_starts = (
        id_starts.join(identities, "idpozo").groupBy("pozo_raiz").agg(first_month)
    )
    new_id_counts = id_starts.groupBy("month").agg(count("*").alias("numeros_nuevos"))
    counts = new_id_counts.join(
        well_starts.groupBy("month").count(), "month", "left"
    ).fillna(0)
    return counts.select(
        month_index_to_label(col("month")).alias("anio_mes_inicio"),
        "numeros_nuevos",
        col("count").alias("pozos_nuevos"),
        (col("numeros_nuevos") - col("count")).alias("renumerados"),
    )


def operator_name_clusters(names: DataFrame) -> DataFrame:
    """Cluster the names from ``companies.company_names`` and pick each cluster's most common one.

    Names are linked if their letters and digits are identical or within an edit distance of one.
    """
    text = col("skeleton")
    skeletons = names.withColumn("skeleton", skeleton(col("empresa")))
    valid_names = skeletons.filter(~is_unstated(col("empresa")) & (text != ""))
    nodes = materialize(valid_names.withColumn("node", _hash_if_long(text)))
    fuzzy_candidates = (
        nodes.select("node", text).filter(F.length(text) >= MIN_TYPO_LENGTH).distinct()
    )
    component_members = _with_component(
        nodes, components_by_shared_key(_one_edit_keys(fuzzy_candidates))
    )
    clusters = component_members.groupBy("component").agg(
        F.min(struct(-col("registros"), "empresa"))["empresa"].alias("nombre_comun"),
        count("*").alias("nombres"),
    )
    clustered = component_members.join(materialize(clusters), "component")
    return clustered.select("empresa", "registros", "nombre_comun", "nombres")


def _one_edit_keys(skeletons: DataFrame) -> DataFrame:
    """Generate match keys by inserting or substituting a wildcard at each position of a skeleton.

    Two distinct skeletons share a key if and only if their edit distance is one, so every link is
    found without generating and comparing candidate pairs.
    """
    text, slot = col("skeleton"), col("slot")
    length = F.length(text)
    # Even slots insert the wildcard; odd slots substitute it for a character.
    prefix = left(text, (slot / 2).cast("int"))
    suffix = right(text, length - ((slot + 1) / 2).cast("int"))
    slots = skeletons.withColumn("slot", explode(sequence(lit(0), 2 * length)))
    return slots.select(
        "node", _hash_if_long(concat(prefix, lit("?"), suffix)).alias("key")
    )


def _hash_if_long(text: Column) -> Column:
    """Replace long text with its SHA-256 digest to limit shuffle size."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s connected component; an isolated node is its own component."""
    joined = df.join(components, "node", "left")
    return materialize(joined.withColumn("component", coalesce("component", "node")))
