"""Default text templates for licence detection."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A reference text for a licence, with its SPDX identifier and category (``terms``)."""

    licence: str
    terms: str
    text: str


# Software licences: SPDX identifier -> (category, names used in licence notices).
_NAMED_LICENCES = {
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache 2.0 License"]),
    "MPL-2.0": ("copyleft", ["Mozilla Public License, Version 2.0"]),
    "GPL-2.0": ("copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    "LGPL-2.1": ("copyleft", ["GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["GNU Affero General Public License, version 3"]),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "CC0-1.0": ("public domain", ["CC0 1.0 Universal"]),
    "Unlicense": ("public domain", []),
}

# Creative Commons licences: (abbreviation, full name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_NAMED_LICENCES |= {
    f"CC-{short_name}-{version}": (
        terms,
        [f"Creative Commons {full_name} {version} {scope} License"],
    )
    for short_name, full_name, terms in _CREATIVE_COMMONS
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
}

# Excerpts used to detect full licence texts and standard file headers.
_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " {} Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_THIRD_CONDITION = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or'
    " implied warranties, including, but not limited to, the implied warranties of merchantability"
    " and fitness for a particular purpose are disclaimed. In no event shall the copyright holder"
    " or contributors be liable for any direct, indirect, incidental, special, exemplary, or"
    " consequential damages (including, but not limited to, procurement of substitute goods or"
    " services; loss of use, data, or profits; or business interruption) however caused and on any"
    " theory of liability, whether in contract, strict liability, or tort (including negligence or"
    " otherwise) arising in any way out of the use of this software, even if advised of the"
    " possibility of such damage."
)
_GRANT_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION} {_BSD_DISCLAIMER}",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_HEADER.format("program", "General", "2"),
    "GPL-3.0": _GNU_HEADER.format("program", "General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("library", "Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("library", "Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("program", "Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_NOTICE_FORMATS = ("Licensed under {}.", "This work is licensed under {}.")


def _build_template_texts(licence: str, names: list[str]) -> list[str]:
    notices = [
        notice.format(name) for notice in _NOTICE_FORMATS for name in (licence, *names)
    ]
    grant = [_GRANT_TEXTS[licence]] if licence in _GRANT_TEXTS else []
    return [f"SPDX-License-Identifier: {licence}", *notices, *grant]


TEMPLATES = (
    LicenceTemplate(
        "LicenseRef-all-rights-reserved", "restricted", "All rights reserved."
    ),
    *(
        LicenceTemplate(licence, terms, text)
        for licence, (terms, names) in _NAMED_LICENCES.items()
        for text in _build_template_texts(licence, names)
    ),
)
