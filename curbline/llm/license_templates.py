"""Text templates for license detection, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}

# Creative Commons license abbreviations and their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The standard GNU license header, and the (name, version) used to format it for each license.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "AGPL-3.0-or-later": ("Affero General Public", "3"),
    "GPL-2.0-or-later": ("General Public", "2"),
    "GPL-3.0-or-later": ("General Public", "3"),
    "LGPL-2.1-or-later": ("Lesser General Public", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General Public", "3"),
}

# Grant clauses for short licenses, and standard headers for long ones.
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_LICENSE_TEXTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": (
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "CC0-1.0": "CC0 1.0 Universal Public Domain Dedication",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx, f"under the {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", f"{name} {version}")
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for name in (f"under CC {short_name}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
    *(
        LicenseTemplate(spdx, _GNU_HEADER.format(*format_args))
        for spdx, format_args in _GNU_LICENSES.items()
    ),
    *(LicenseTemplate(spdx, text) for spdx, text in _LICENSE_TEXTS.items()),
)

# Every template contains at least one of these keywords, so text with no keyword nearby can skip compression.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "unencumbered",
)

# Words that change the meaning of a license when they are added, dropped or replaced.
DECISIVE_WORDS = frozenset(
    "affero commercial except lesser nc nd never no noderivatives non noncommercial nor not only sa sharealike unless "
    "without".split()
)
