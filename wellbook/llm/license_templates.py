"""Text templates for detecting licence notices in documents."""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

# After lower-casing A-Z, a word is a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Template:
    """A licence notice template. Key phrases are in [brackets] and must match word for word."""

    label: str
    wording: str

    def __post_init__(self) -> None:
        if not any(is_key for _, is_key in self.words()):
            raise ValueError(f"the template of {self.label} has no key phrase")

    def words(self) -> list[tuple[str, bool]]:
        """Return the words in order, each with a flag for whether it is part of a key phrase."""
        parts = re.split(r"[\[\]]", self.wording.translate(_LOWER))
        return [
            (word, index % 2 == 1)
            for index, part in enumerate(parts)
            for word in re.findall(WORD_PATTERN, part)
        ]


# Short phrases that identify a licence regardless of context.
PHRASE_TEMPLATES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Standard boilerplate from each licence's notice.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge,] to any person obtaining a copy of this "
        "software and [associated documentation files]",
    ),
    Template("apache-2", "http://www.[apache.org/licenses/LICENSE-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms,] with or without modification, are "
        "[permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify,] and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    *(
        Template(label, wording)
        for label, name, version in (
            ("gpl-2", "General", "2"),
            ("gpl-3", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3", "Lesser General", "3"),
            ("agpl-3", "Affero General", "3"),
        )
        for wording in (
            f"licensed under the [GNU {name} Public License, version {version}]",
            f"under the terms of the [GNU {name} Public License] as published by the Free Software "
            f"Foundation, either [version {version}] of the License",
        )
    ),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License,] v. [2.0]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] 4.0"
    ),
    Template("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial] 4.0"
    ),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
)
