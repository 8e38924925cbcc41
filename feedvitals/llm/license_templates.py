"""Default license text and notice templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED, RESERVED = "restricted", "reserved"


@dataclass(frozen=True)
class LicenseTemplate:
    """A text variant of a ``license``. Matches must include the ``required`` words, which distinguish similar licenses."""

    license: str
    category: str
    text: str
    required: str = ""


# SPDX identifier, category, license name as written in notices, and the required words from that name.
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, "the MIT License", "MIT"),
    ("ISC", PERMISSIVE, "the ISC License", "ISC"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", COPYLEFT, "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", COPYLEFT, "the GNU General Public License, version 3", "GNU 3"),
    (
        "LGPL-2.1",
        COPYLEFT,
        "the GNU Lesser General Public License, version 2.1",
        "Lesser 2 1",
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        "the GNU Lesser General Public License, version 3",
        "Lesser 3",
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        "the GNU Affero General Public License, version 3",
        "Affero",
    ),
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal", "CC0"),
    ("CC-BY-4.0", PERMISSIVE, "CC BY 4.0", "CC BY 4"),
    ("CC-BY-SA-4.0", COPYLEFT, "CC BY-SA 4.0", "CC SA 4"),
    ("CC-BY-NC-4.0", RESTRICTED, "CC BY-NC 4.0", "CC NC 4"),
    ("CC-BY-ND-4.0", RESTRICTED, "CC BY-ND 4.0", "CC ND 4"),
    ("CC-BY-NC-SA-4.0", RESTRICTED, "CC BY-NC-SA 4.0", "CC NC SA 4"),
    ("CC-BY-NC-ND-4.0", RESTRICTED, "CC BY-NC-ND 4.0", "CC NC ND 4"),
    (
        "CC-BY-4.0",
        PERMISSIVE,
        "a Creative Commons Attribution 4.0 International License",
        "Attribution 4",
    ),
    (
        "CC-BY-SA-4.0",
        COPYLEFT,
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "ShareAlike 4",
    ),
    (
        "CC-BY-NC-4.0",
        RESTRICTED,
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "NonCommercial 4",
    ),
    (
        "CC-BY-ND-4.0",
        RESTRICTED,
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "NoDerivatives 4",
    ),
)
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

# Grant clauses and file headers of common licenses, followed by their one-line notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE, "Apache"),
    LicenseTemplate("GPL-2.0", COPYLEFT, _GNU.format("", "2"), "GNU 2"),
    LicenseTemplate("GPL-3.0", COPYLEFT, _GNU.format("", "3"), "GNU 3"),
    LicenseTemplate("LGPL-2.1", COPYLEFT, _GNU.format("Lesser", "2.1"), "Lesser 2"),
    LicenseTemplate("LGPL-3.0", COPYLEFT, _GNU.format("Lesser", "3"), "Lesser 3"),
    LicenseTemplate("AGPL-3.0", COPYLEFT, _GNU.format("Affero", "3"), "Affero"),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    LicenseTemplate("All-Rights-Reserved", RESERVED, "All rights reserved", "reserved"),
    *(
        LicenseTemplate(spdx_id, category, f"{prefix} {name}", required)
        for spdx_id, category, name, required in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
)
