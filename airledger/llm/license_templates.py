"""Text templates for well-known licenses: standard notices and one-line statements."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A text must contain all of the ``essential`` words to match."""

    license_id: str
    family: str
    text: str
    essential: str


# Standard notices, as published by the license stewards.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

# The GNU licenses: short name, full name and version.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2.0"),
    ("GPL", "GNU General Public License", "3.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3.0"),
    ("AGPL", "GNU Affero General Public License", "3.0"),
)

# The Creative Commons licenses: code, full name and family.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)


def _build_statement_templates(
    license_id: str, family: str, *names: str
) -> list[LicenseTemplate]:
    """Build templates for a license's SPDX tag and a "Licensed under" statement for each of its names."""
    spdx_template = LicenseTemplate(
        license_id,
        family,
        f"SPDX-License-Identifier: {license_id}",
        f"SPDX {license_id}",
    )
    return [
        spdx_template,
        *(
            LicenseTemplate(license_id, family, f"Licensed under {name}", name)
            for name in names
        ),
    ]


def _build_standard_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate("MIT", "permissive", _MIT_GRANT, "granted sublicense sell"),
        LicenseTemplate("ISC", "permissive", _ISC_GRANT, "granted any purpose fee"),
        LicenseTemplate(
            "BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES, "permitted retain reproduce"
        ),
        LicenseTemplate(
            "BSD-3-Clause",
            "permissive",
            _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
            "permitted reproduce endorse",
        ),
        LicenseTemplate(
            "Apache-2.0", "permissive", _APACHE_NOTICE, "Apache 2.0 compliance"
        ),
        LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_NOTICE, "Mozilla 2.0"),
        LicenseTemplate(
            "Unlicense",
            "public-domain",
            _UNLICENSE_NOTICE,
            "unencumbered public domain",
        ),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved",
            "proprietary",
            "All rights reserved",
            "all rights reserved",
        ),
        *_build_statement_templates("MIT", "permissive", "the MIT License"),
        *_build_statement_templates("ISC", "permissive", "the ISC License"),
        *_build_statement_templates(
            "BSD-2-Clause",
            "permissive",
            "the BSD 2-Clause License",
            "the 2-Clause BSD License",
        ),
        *_build_statement_templates(
            "BSD-3-Clause",
            "permissive",
            "the BSD 3-Clause License",
            "the 3-Clause BSD License",
        ),
        *_build_statement_templates(
            "Apache-2.0", "permissive", "the Apache License, Version 2.0", "Apache 2.0"
        ),
        *_build_statement_templates(
            "MPL-2.0", "copyleft", "the Mozilla Public License 2.0", "MPL 2.0"
        ),
        *_build_statement_templates("Unlicense", "public-domain", "the Unlicense"),
        *_build_statement_templates("CC0-1.0", "public-domain", "CC0"),
    ]
    for short_name, name, version in _GNU_LICENSES:
        license_id = f"{short_name}-{version}"
        notice = _GNU_NOTICE.format(name=name, version=version)
        templates.append(
            LicenseTemplate(license_id, "copyleft", notice, f"{name} {version}")
        )
        templates += _build_statement_templates(
            license_id,
            "copyleft",
            f"the {name}, version {version}",
            f"{short_name} v{version}",
        )
    for code, name, family in _CREATIVE_COMMONS_LICENSES:
        for version in ("3.0", "4.0"):
            names = f"CC {code} {version}", f"a Creative Commons {name} {version}"
            templates += _build_statement_templates(
                f"CC-{code}-{version}", family, *names
            )
    return templates


TEMPLATES = tuple(_build_standard_templates())
