"""Default license notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple

# License categories, from the least to the most restrictive for use as training data.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)


class Template(NamedTuple):
    """One wording of a license notice. A match must include all ``key_words``, which distinguish similar licenses."""

    license: str
    category: str
    key_words: str
    text: str


# Common one-line notices, labelled with their SPDX identifier where one exists.
_ONE_LINE_TEMPLATES = (
    Template(
        "CC0-1.0",
        "public_domain",
        "cc0",
        "Dedicated to the public domain under CC0 1.0",
    ),
    Template("MIT", "permissive", "mit license", "Released under the MIT License"),
    Template(
        "Apache-2.0",
        "permissive",
        "apache 2",
        "Licensed under the Apache License, Version 2.0",
    ),
    Template(
        "BSD-2-Clause", "permissive", "bsd 2", "Licensed under the BSD 2-Clause License"
    ),
    Template(
        "BSD-3-Clause", "permissive", "bsd 3", "Licensed under the BSD 3-Clause License"
    ),
    Template("CC-BY-4.0", "permissive", "cc by 4", "Licensed under CC BY 4.0"),
    Template("CC-BY-SA-4.0", "copyleft", "cc by sa 4", "Licensed under CC BY-SA 4.0"),
    Template(
        "GPL-2.0",
        "copyleft",
        "gnu 2",
        "Licensed under the GNU General Public License, version 2",
    ),
    Template(
        "GPL-3.0",
        "copyleft",
        "gnu 3",
        "Licensed under the GNU General Public License, version 3",
    ),
    Template(
        "LGPL-3.0",
        "copyleft",
        "lesser 3",
        "Licensed under the GNU Lesser General Public License, version 3",
    ),
    Template(
        "AGPL-3.0",
        "copyleft",
        "affero 3",
        "Licensed under the GNU Affero General Public License, version 3",
    ),
    Template(
        "CC-BY-NC-4.0", "non_commercial", "cc by nc 4", "Licensed under CC BY-NC 4.0"
    ),
    Template(
        "CC-BY-NC-SA-4.0",
        "non_commercial",
        "cc by nc sa 4",
        "Licensed under CC BY-NC-SA 4.0",
    ),
    Template(
        "CC-BY-ND-4.0", "proprietary", "cc by nd 4", "Licensed under CC BY-ND 4.0"
    ),
    Template(
        "CC-BY-NC-ND-4.0",
        "proprietary",
        "cc by nc nd 4",
        "Licensed under CC BY-NC-ND 4.0",
    ),
    Template(
        "All-Rights-Reserved", "proprietary", "rights reserved", "All rights reserved"
    ),
)

# The grant clauses of the standard license texts and file headers.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version {} of the License"""
_HEADER_TEMPLATES = (
    Template(
        "Unlicense",
        "public_domain",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "MIT",
        "permissive",
        "granted restriction",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "ISC",
        "permissive",
        "fee granted",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "BSD",
        "permissive",
        "redistribution permitted",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    ),
    Template(
        "Apache-2.0",
        "permissive",
        "apache 2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("GPL-2.0", "copyleft", "gnu 2", _GNU_HEADER.format("General", 2)),
    Template("GPL-3.0", "copyleft", "gnu 3", _GNU_HEADER.format("General", 3)),
    Template(
        "LGPL-3.0", "copyleft", "lesser 3", _GNU_HEADER.format("Lesser General", 3)
    ),
    Template(
        "AGPL-3.0", "copyleft", "affero 3", _GNU_HEADER.format("Affero General", 3)
    ),
)

TEMPLATES = _ONE_LINE_TEMPLATES + _HEADER_TEMPLATES
