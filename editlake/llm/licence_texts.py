"""Training data for the licence scanner: common licence names and excerpts from their public notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    """A group of licences with similar terms: the ``names`` used in notices and ``passages`` from their text."""

    names: tuple[str, ...]
    passages: tuple[str, ...]


def _creative_commons_family(*codes: str) -> LicenceFamily:
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "SA": "ShareAlike",
        "ND": "NoDerivatives",
    }
    titles = ["-".join(terms[term] for term in code.split("-")) for code in codes]
    names = (
        *(f"CC {code}" for code in codes),
        *(f"Creative Commons {title}" for title in titles),
    )
    return LicenceFamily(
        names, tuple(f"creativecommons.org/licenses/{code}" for code in codes)
    )


FAMILIES = {
    "Apache": LicenceFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
            "www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "MIT": LicenceFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "GPL": LicenceFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "AGPL": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "CC-BY": _creative_commons_family("BY"),
    "CC-BY-SA": _creative_commons_family("BY-SA"),
    "CC-BY-NC": _creative_commons_family("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "CC-BY-ND": _creative_commons_family("BY-ND"),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "has waived all copyright and related or neighboring rights to this work",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
            "without the prior written permission of the publisher",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "Proprietary and confidential.",
        ),
    ),
}

# Templates for notices that name a licence, and version suffixes that may follow the name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This work is licensed under the {}",
    "Distributed under the terms of the {}",
    "Text is available under the {}",
    "Use of this source code is governed by a {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
VERSIONS = (
    "",
    "",
    " 1.0",
    " 3.0",
    " 4.0",
    " 4.0 International License",
    ", Version 2.0",
    ", version 3",
    " or later",
)

# Ordinary sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She has held a driving license for ten years.",
    "The bar is licensed to sell wine, and two tables are reserved for members.",
    "The museum is open to the general public free of charge.",
    "He studied at MIT and wrote software for a foundation.",
    "The Apache lived in the region under the terms of a treaty.",
    "All people have equal rights under the law.",
    "The album was released under the name of the band, and version 2.0 came a year later.",
    "Restart the Apache server, then open the file in Mozilla Firefox.",
    "This work is creative, and a copy is available in the public library.",
    "The program is distributed in source and binary forms for GNU and BSD systems.",
    "Er kommt mit dem Zug und bringt die Zeitung mit.",
)

# Corpus text matching this pattern might be a notice, so it is excluded from the negative examples.
KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|public domain|creative ?commons|\bcc[ -]?(by|0)\b|gpl|redistribut"
