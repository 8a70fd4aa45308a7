"""Default templates for licence scanning: one-line notices, SPDX tags and key passages of licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a ``license``, with the ``category`` of its terms."""

    license: str
    category: str
    text: str


# Maps each licence's SPDX identifier to its category and the names used for it in notices.
_LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-2.0": (
        "copyleft",
        ["the GNU General Public License, version 2", "the GNU GPL v2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["the GNU General Public License, version 3", "the GNU GPL v3"],
    ),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        [
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
    ),
    "CC0-1.0": ("public-domain", ["CC0 1.0"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
    "All-Rights-Reserved": ("restricted", []),
}

# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)

# The sentence that identifies each licence's full text or file header.
_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        LicenseTemplate(identifier, category, f"{prefix} {name}.")
        for identifier, (category, names) in _LICENSES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(
            identifier,
            category,
            f"SPDX-License-Identifier: {identifier}{version_suffix}",
        )
        for identifier, (category, names) in _LICENSES.items()
        if names
        for version_suffix in (
            ["", "-only", "-or-later"] if "GPL" in identifier else [""]
        )
    ),
    *(
        LicenseTemplate(identifier, _LICENSES[identifier][0], passage)
        for identifier, passage in _PASSAGES.items()
    ),
)
