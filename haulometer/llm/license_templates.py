"""Text templates for common licences by SPDX identifier: names, standard headers and opening terms."""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Versioned licence families, mapped to (versions, name formats for one-line notices).
_FAMILIES = {
    "Apache": (
        ("1.1", "2.0"),
        ["the Apache License, Version {}", "the Apache {} License"],
    ),
    "MPL": (("1.0", "1.1", "2.0"), ["the Mozilla Public License, Version {}"]),
    "EPL": (("1.0", "2.0"), ["the Eclipse Public License, Version {}"]),
    "GPL": (
        ("1.0", "2.0", "3.0"),
        ["the GNU General Public License, version {}", "the GNU GPL v{}"],
    ),
    "LGPL": (("2.1", "3.0"), ["the GNU Lesser General Public License, version {}"]),
    "AGPL": (("3.0",), ["the GNU Affero General Public License, version {}"]),
    "GFDL": (("1.2", "1.3"), ["the GNU Free Documentation License, Version {}"]),
}

# The conditions and editions of the Creative Commons licences.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}

# Licence names used in one-line notices, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Unlicense": ["the Unlicense"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"{family}-{version}": [name.format(version) for name in names]
        for family, (versions, names) in _FAMILIES.items()
        for version in versions
    },
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {full_name} {version} {edition} License".replace(
                "Derivatives 3", "Derivs 3"
            ),
        ]
        for code, full_name in _CC_CONDITIONS.items()
        for version, edition in _CC_EDITIONS.items()
    },
}

_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General "
    "Public License as published by the Free Software Foundation, either version {1} of the License, or (at your "
    "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
    "GNU {0}General Public License for more details."
)

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)

# Standard headers, licence terms and the title lines of longer licences.
_TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.',
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    ("BSD-2-Clause", _BSD_TERMS.format("")),
    (
        "BSD-3-Clause",
        _BSD_TERMS.format(
            "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission. "
        ),
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or "
        'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-1.0", "Mozilla Public License Version 1.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", _GNU_HEADER.format("", "1")),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", _GNU_HEADER.format("", "2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", _GNU_HEADER.format("", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", _GNU_HEADER.format("Library ", "2")),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser ", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser ", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", _GNU_HEADER.format("Affero ", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (RIGHTS_RESERVED, "All rights reserved."),
]

TEMPLATES = [
    *(
        (spdx_id, notice.format(name))
        for spdx_id, names in _NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _NAMES),
    *_TEXTS,
]
