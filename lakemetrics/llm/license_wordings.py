"""Names, notices, file headers and full texts of public licences."""

from __future__ import annotations

import re
from importlib.resources import files

_GNU = "{start}: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. {it} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."


def _gnu(thing: str, kind: str, version: str) -> str:
    return _GNU.format(start=f"This {thing} is free software", it=f"This {thing}", kind=kind, version=version)


HEADERS = {
    "GPL-2.0 header": _gnu("program", "", "2"),
    "LGPL-2.0 header": _gnu("library", "Library ", "2"),
    "LGPL-2.1 header": _gnu("library", "Lesser ", "2.1"),
    "LGPL-3.0 header": _gnu("program", "Lesser ", "3"),
    "AGPL-3.0 header": _gnu("program", "Affero ", "3"),
}

#: Licence -> the names it goes by.
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "Apache": ["Apache License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "BSD": ["BSD License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0"],
    "CC0": ["CC0 License", "Creative Commons Zero"],
    "Unlicense": ["Unlicense"],
}
for _id, _kind, _versions in [("GPL", "", "1 2 3"), ("LGPL", "Lesser ", "2.1 3"), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")]:
    _full = f"GNU {_kind}General Public License"
    NAMES.setdefault(_id, []).extend([_full, _full[4:], f"GNU {_id}", f"{_id} License", _id])
    for _v in _versions.split():
        NAMES[f"{_id}-{_v if '.' in _v else _v + '.0'}"] = [
            f"{name}{mark}{_v}" for name in (_full, _full[4:], f"GNU {_id}", _id) for mark in (", version ", " v", " v. ", " ")
        ]
for _kind, _words in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
]:
    for _v in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES.setdefault(f"CC-{_kind}-{_v}".rstrip("-"), []).extend(
            f"{name} {_v}".strip() for name in (f"CC {_kind}", f"Creative Commons {_kind}", f"Creative Commons {_words}")
        )

#: What stands in front of a name in a notice.
LEADS = [
    f"{work}licensed under {terms}{the}" for work in ("", "This work is ") for terms in ("", "the terms of ") for the in ("", "the ")
] + ["SPDX-License-Identifier: "]

#: Words that mean the same in a notice: the first stands for all.
SAME = [
    "licensed released distributed available published provided covered offered shared",
    "license licence",
    "work project software program code file package document content text article dataset",
    "the a an",
]


def notices() -> list[tuple[str, str]]:
    """Every name behind every lead, as (name of the notice, wording); of four words at
    least, the fewest that the search is sure to find."""
    every = [(f"{license} notice", lead + name) for license, names in NAMES.items() for name in dict.fromkeys(names) for lead in LEADS]
    return [(name, text) for name, text in every if len(re.findall("[A-Za-z0-9]+", text)) >= 4]


def full_texts() -> dict[str, str]:
    """The stored licence texts, from their first word to their last."""
    stored = sorted((f for f in files(__package__).joinpath("licenses").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return {f"{f.name[:-4]} text": re.sub(r"^\W+|\W+$", "", f.read_text(encoding="utf-8")) for f in stored}
