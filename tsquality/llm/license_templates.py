"""Built-in license templates: generated short notices, plus the headers and full texts of common licenses."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# GNU licenses as (full name, abbreviation, version), keyed by SPDX identifier.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "AGPL", "3"),
    "GPL-2.0": ("GNU General Public License", "GPL", "2"),
    "GPL-3.0": ("GNU General Public License", "GPL", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "LGPL", "3"),
}

# License names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
    **{
        f"CC-{abbrev}-4.0": (f"CC {abbrev} 4.0", f"Creative Commons {name} 4.0")
        for abbrev, name in _CREATIVE_COMMONS_NAMES.items()
    },
    **{
        spdx_id: (f"{name}, version {version}", f"{abbrev} v{version}")
        for spdx_id, (name, abbrev, version) in _GNU_LICENSES.items()
    },
}

# Common phrasings of a one-line license notice.
_NOTICE_PHRASES = (
    "{}",
    "Licensed under {}",
    "This work is licensed under the {}",
    "Released under the {}",
    "This file is distributed under the terms of the {}",
)

# License excerpts: either the standard file header or the grant and its conditions.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0}
    as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
    version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        spdx_id: _GNU_HEADER.format(name, version)
        for spdx_id, (name, _, version) in _GNU_LICENSES.items()
    },
}

# Licenses with no text in license_texts/, mapped to (base SPDX identifier, base name, variant name). Each differs from
# its base in only a few clauses, so the base text is reused with the name substituted. Otherwise their license files
# would be misclassified as the more permissive base license.
_VARIANTS = {
    "AGPL-3.0": ("GPL-3.0", "GNU General", "GNU Affero General"),
    **{
        f"CC-{abbrev}-4.0": (
            f"CC-{base}-4.0",
            f"{_CREATIVE_COMMONS_NAMES[base]} 4.0",
            f"{_CREATIVE_COMMONS_NAMES[abbrev]} 4.0",
        )
        for abbrev, base in {
            "BY-NC": "BY",
            "BY-NC-ND": "BY",
            "BY-ND": "BY",
            "BY-NC-SA": "BY-SA",
        }.items()
    },
}


def _build_full_text(spdx_id: str) -> str:
    """Return the full text of a license, including its disclaimer."""
    if spdx_id in _VARIANTS:
        base_id, base_name, variant_name = _VARIANTS[spdx_id]
        return re.sub(
            r"\s+".join(map(re.escape, base_name.split())),
            variant_name,
            _build_full_text(base_id),
            flags=re.IGNORECASE,
        )
    return (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates (`license`, `text`). Add rows, such as SPDX full texts, to detect more licenses."""
    rows = [
        (spdx_id, phrase.format(name))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for phrase in _NOTICE_PHRASES
    ]
    rows += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES
    ]
    rows += _LICENSE_TEXTS.items()
    rows += [(spdx_id, _build_full_text(spdx_id)) for spdx_id in _LICENSE_NAMES]
    rows += [
        (ALL_RIGHTS_RESERVED, f"{prefix}All rights reserved")
        for prefix in ("", "Copyright (c) ")
    ]
    return spark.sql(
        "SELECT inline(arrays_zip(?, ?)) AS (license, text)",
        list(map(list, zip(*rows))),
    )
