"""Text templates for detecting common licenses."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product, starmap

# Applied after ASCII lowercasing: a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWERCASE_TABLE))


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license.

    If ``key_phrases`` is set, those phrases are required and the rest of the text is fuzzy-matched. Otherwise, the
    entire text must match word for word.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        padded_text = f" {' '.join(self.words)} "
        if not self.words or not all(
            f" {phrase} " in padded_text for phrase in self.mandatory
        ):
            raise ValueError(
                f"the wording of {self.label} must have words, and contain its key phrases"
            )

    @property
    def words(self) -> list[str]:
        return extract_words(self.wording)

    @property
    def mandatory(self) -> list[str]:
        return [
            " ".join(extract_words(phrase))
            for phrase in self.key_phrases or (self.wording,)
        ]


# The three license statements that a scan reports individually.
BASE_TEMPLATES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Public licenses that are cited with a version, as label -> (title, *versions). The major version is appended to
# the label.
_VERSIONED_TITLES = {
    "apache": ("Apache License", "1.1", "2.0"),
    "gpl": ("GNU General Public License", "2", "3"),
    "mpl": ("Mozilla Public License", "1.1", "2.0"),
    "epl": ("Eclipse Public License", "1.0", "2.0"),
    "eupl": ("European Union Public Licence", "1.1", "1.2"),
    "cddl": ("Common Development and Distribution License", "1.0", "1.1"),
    "artistic": ("Artistic License", "1.0", "2.0"),
    "bsl": ("Boost Software License", "1.0"),
    "ofl": ("SIL Open Font License", "1.1"),
}
_VERSION_FORMS = ("{}", "version {}", "v{}", "v. {}")

# Standalone titles and statements that identify a license or the absence of one.
_STATEMENTS = {
    "all-rights-reserved": ("All rights reserved",),
    "mit": ("The MIT License (MIT)", "MIT licensed"),
    "bsd": ("BSD 2-Clause", "BSD 3-Clause", "2-clause BSD", "3-clause BSD"),
    "isc": ("ISC License",),
    "gpl-2": ("GPLv2",),
    "gpl-3": ("GPLv3",),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "agpl": ("GNU Affero General Public License",),
    "gfdl": ("GNU Free Documentation License",),
    "odbl": ("Open Database License",),
    "sspl": ("Server Side Public License",),
    "busl": ("Business Source License",),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
}

# Creative Commons terms that can be added to Attribution (BY), their valid combinations, and the license versions.
_CC_TERMS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
_CC_COMBINATIONS = (("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# SPDX identifiers by label. Creative Commons identifiers are omitted because they already match the CC abbreviations.
_SPDX_IDENTIFIERS = {
    "mit": ("MIT",),
    "apache-2": ("Apache-2.0",),
    "bsd": ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"),
    "isc": ("ISC",),
    "gpl-2": ("GPL-2.0",),
    "gpl-3": ("GPL-3.0",),
    "lgpl": ("LGPL",),
    "agpl": ("AGPL",),
    "gfdl": ("GFDL",),
    "mpl-2": ("MPL-2.0",),
    "epl-1": ("EPL-1.0",),
    "epl-2": ("EPL-2.0",),
    "eupl-1": ("EUPL",),
    "cddl-1": ("CDDL",),
    "artistic-2": ("Artistic-2.0",),
    "bsl-1": ("BSL-1.0",),
    "ofl-1": ("OFL-1.1",),
    "zlib": ("Zlib",),
    "unlicense": ("Unlicense",),
}

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
    "by the Free Software Foundation, either version {} of the License"
)

# Grant clauses from standard public license notices, each with the key phrases that must match exactly.
_NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        ("in compliance with the License", "apache.org/licenses/LICENSE-2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted provided"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("for any purpose", "with or without fee is hereby granted"),
    ),
    *(
        Template(
            f"gpl-{version}",
            _GNU_NOTICE.format(version),
            (
                "GNU General Public License",
                "Free Software Foundation",
                f"version {version}",
            ),
        )
        for version in (2, 3)
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("subject to the terms", "Mozilla Public License", "2.0"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
        ("granted to anyone", "alter it and redistribute it freely"),
    ),
    Template(
        "bsl-1",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software",
        ("any person or organization", "execute, and transmit"),
    ),
    Template(
        "ofl-1",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, "
        "study, copy, merge, embed, modify, redistribute, and sell modified and unmodified copies",
        ("a copy of the Font Software", "modified and unmodified copies"),
    ),
    Template(
        "postgresql",
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without "
        "fee, and without a written agreement is hereby granted",
        ("for any purpose", "without a written agreement"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)


def _iter_short_statements() -> Iterator[tuple[str, str]]:
    for label, (title, *versions) in _VERSIONED_TITLES.items():
        for version, version_format in product(versions, _VERSION_FORMS):
            yield f"{label}-{version[0]}", f"{title} {version_format.format(version)}"
    yield from (
        (label, statement)
        for label, statements in _STATEMENTS.items()
        for statement in statements
    )
    for name, version in product(
        ("CC BY", "Creative Commons Attribution"), _CC_VERSIONS
    ):
        yield "cc-by", f"{name} {version}"
    for terms in _CC_COMBINATIONS:
        label = "-".join(["cc-by", *terms])
        yield label, label
        yield label, "-".join(
            ["Creative Commons Attribution", *map(_CC_TERMS.get, terms)]
        )
    for label, identifiers in _SPDX_IDENTIFIERS.items():
        yield from (
            (label, f"SPDX-License-Identifier: {identifier}")
            for identifier in identifiers
        )


def _build_template_catalogue() -> tuple[Template, ...]:
    """Return all templates, deduplicated by word sequence, with the base templates first."""
    templates_by_words = {}
    for template in (
        *BASE_TEMPLATES,
        *starmap(Template, _iter_short_statements()),
        *_NOTICES,
    ):
        templates_by_words.setdefault(tuple(template.words), template)
    return tuple(templates_by_words.values())


TEMPLATES = _build_template_catalogue()
