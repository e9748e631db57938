"""What files say about common licences: full texts, standard headers and short notices."""

from __future__ import annotations

from importlib.resources import files

# Names in short notices, by SPDX identifier.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "0BSD License"],
    "Apache-2.0": ["Apache License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal License"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL", "GPL"],
    "ISC": ["ISC License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
# Licences with versions, each version a licence of its own.
VERSIONED = {
    "AGPL": (["GNU Affero General Public License", "AGPL", "GNU AGPL"], ["3.0"]),
    "Apache": (["Apache License", "Apache Software License"], ["1.0", "1.1", "2.0"]),
    "BSL": (["Boost Software License"], ["1.0"]),
    "EPL": (["Eclipse Public License"], ["1.0", "2.0"]),
    "GFDL": (["GNU Free Documentation License"], ["1.1", "1.2", "1.3"]),
    "GPL": (["GNU General Public License", "GPL", "GNU GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "LGPL", "GNU LGPL"], ["2.0", "2.1", "3.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Words of any notice, whatever licence it names; they don't count.
COMMON_WORDS = (
    "a all an and any are as at available be by can code copying details distributed file files following for found from full governed "
    "here identifier in information international is it its library licence licenced licences license licensed licenses made may more of "
    "on or our package project projects release released repository see software source spdx style subject terms text that the these this "
    "to under universal unless use used version which with work you your"
).split()
GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_REST = (
    " This {} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} for more details. You should have received a copy of the {} "
    "along with this {}. If not, see <https://www.gnu.org/licenses/>."
)
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
APACHE_REST = (
    ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
APACHE_GRANT = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
    "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you under "
    'the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
    "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)


def full_texts() -> dict[str, str]:
    """Whole licences by SPDX identifier."""
    folder = files("quantlane.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # The Affero licence is the GNU GPL under its own name, but for one section.
    affero = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return texts | {"AGPL-3.0": affero}


def templates() -> list[tuple[str, str]]:
    """Every template as an SPDX identifier and a text."""
    names = [(licence, name) for licence, all_names in NAMES.items() for name in all_names]
    names += [(f"{k}-{v}", f"{name}, version {v}") for k, (all_names, versions) in VERSIONED.items() for name in all_names for v in versions]
    for kind, words in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names += [(f"CC-{kind}-{v}", f"CC {kind} {v}"), (f"CC-{kind}-{v}", f"Creative Commons {words} {v} International License")]
            names += [(f"CC-{kind}-{v}", f"Creative Commons {words} {v} Public License")]

    whole = full_texts()
    found = names + list(whole.items())
    # The title, with the date of the version.
    found += [(k, text.strip().split("\n\n")[0]) for k, text in whole.items() if k.rpartition("-")[0] in VERSIONED]
    found += [("MIT", whole["MIT"].split("\n\n")[0]), ("ISC", whole["ISC"].split("\n\n")[0]), ("MPL-2.0", MPL_HEADER)]
    found += [("Apache-2.0", h + rest) for h in (APACHE_HEADER, APACHE_GRANT) for rest in ("", APACHE_REST)]
    for kind, work in (("GPL", "program"), ("LGPL", "library"), ("AGPL", "program")):
        name = VERSIONED[kind][0][0]
        for v in VERSIONED[kind][1]:
            header = GNU_HEADER.format(work, name, v)
            found += [(f"{kind}-{v}", header), (f"{kind}-{v}", header + GNU_REST.format(work, name, name, work))]
    # One licence for each text, the first in the alphabet.
    return [(licence, text) for text, licence in dict((t, k) for k, t in sorted(found, reverse=True)).items()]
