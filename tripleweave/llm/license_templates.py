"""Default templates for license notice detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The text of a license notice, with required key phrases in square brackets.

    A match is rejected if any phrase in ``unless`` overlaps its first key phrase.
    """

    label: str
    text: str
    unless: tuple[str, ...] = ()


# Standalone phrases that count as a match regardless of context.
MENTIONS = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# Common short notices and standard license headers or grants, with labels based on SPDX identifiers.
NOTICES = (
    Template("mit", "[MIT License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template("apache-2.0", "under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "gpl-2.0",
        "the GNU [General Public License], [version 2]",
        unless=("lesser general", "library general"),
    ),
    Template(
        "gpl-3.0",
        "the GNU [General Public License], [version 3]",
        unless=("lesser general", "affero general"),
    ),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the [GNU {name}] as published by the"
            f" Free Software Foundation, either [version {version}] of the License",
        )
        for label, name, version in (
            ("gpl-2.0", "General Public License", "2"),
            ("gpl-3.0", "General Public License", "3"),
            ("lgpl-2.1", "Lesser General Public License", "2.1"),
            ("lgpl-3.0", "Lesser General Public License", "3"),
            ("agpl-3.0", "Affero General Public License", "3"),
        )
    ),
    Template("lgpl-2.1", "the GNU [Lesser General Public License], [version 2.1]"),
    Template("lgpl-3.0", "the GNU [Lesser General Public License], [version 3]"),
    Template("agpl-3.0", "the GNU [Affero General Public License], [version 3]"),
    Template("mpl-2.0", "the [Mozilla Public License], v. [2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in source and binary forms, [with or without modification], are permitted provided"
        " that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    Template("cc0-1.0", "[CC0 1.0]"),
    Template("cc-by-4.0", "[CC BY 4.0]"),
    Template("cc-by-4.0", "[Creative Commons Attribution 4.0]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nc", "[CC BY-NC]", unless=("NC-SA", "NC-ND")),
    Template(
        "cc-by-nc",
        "[Creative Commons Attribution-NonCommercial]",
        unless=("NonCommercial-ShareAlike", "NonCommercial-NoDerivatives"),
    ),
    Template("cc-by-nc-sa", "[CC BY-NC-SA]"),
    Template("cc-by-nc-sa", "[Creative Commons Attribution-NonCommercial-ShareAlike]"),
    Template("cc-by-nc-nd", "[CC BY-NC-ND]"),
    Template(
        "cc-by-nc-nd", "[Creative Commons Attribution-NonCommercial-NoDerivatives]"
    ),
)

TEMPLATES = MENTIONS + NOTICES
