"""Templates for the standard notices of common public licenses, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template for ``license``. Matches must contain the distinctive ``required`` words."""

    license: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""

_BSD_3 = f"""{_BSD_2}
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_NAMES = {"GPL": "", "LGPL": "Lesser", "AGPL": "Affero"}
_GNU_VERSIONS = [
    ("GPL", "2"),
    ("GPL", "3"),
    ("LGPL", "2.1"),
    ("LGPL", "3"),
    ("AGPL", "3"),
]
_GNU_WORDINGS = [
    "Licensed under the GNU {name} General Public License, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {name} General Public License as published by the Free Software Foundation, either"
    " version {version} of the License",
]

_CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT License"),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2"),
    LicenseTemplate("BSD-2-Clause", _BSD_2),
    LicenseTemplate("BSD-3-Clause", _BSD_3, "endorse"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("MPL-2.0", _MPL, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate("CC0-1.0", "Licensed under CC0 1.0 Universal.", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(
            f"{family}-{float(version)}",
            notice.format(name=_GNU_NAMES[family], version=version),
            f"GNU {_GNU_NAMES[family]} {version}",
        )
        for family, version in _GNU_VERSIONS
        for notice in _GNU_WORDINGS
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            f"Licensed under {name} {version}",
            f"{name} {version}",
        )
        for code, full_name in _CC_NAMES.items()
        for name in (f"CC {code}", f"Creative Commons {full_name}")
        for version in _CC_VERSIONS
    ),
)

# Source files often contain only an SPDX identifier tag, which must match in full.
_SPDX_TAGS = {
    template.license: f"SPDX-License-Identifier: {template.license}"
    for template in _NOTICE_TEMPLATES
    if not template.license.startswith("LicenseRef")
}

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(LicenseTemplate(spdx_id, tag, tag) for spdx_id, tag in _SPDX_TAGS.items()),
)
