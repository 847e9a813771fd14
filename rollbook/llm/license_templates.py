"""Default templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a ``license``. ``terms`` is its license category."""

    license: str
    terms: str
    text: str


# In increasing order of precedence. A bare reservation of rights is overridden by any license in
# the same text; the other categories run from least to most restrictive.
LICENSE_CATEGORIES = (
    "reserved",
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

# Standard notices and opening grants of public licenses, labelled with their SPDX identifiers.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NOTICES = (
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0"),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
)

# GNU licenses: identifier, name, and version as written in notices.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licenses: short name, long name and license category.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def standard_templates() -> list[LicenseTemplate]:
    """Return notice and ``SPDX-License-Identifier`` templates for common licenses."""
    templates = list(_NOTICES)
    for identifier, name, version in _GNU_LICENSES:
        grant = (
            f"under the terms of the {name} as published by the Free Software Foundation, "
            f"either version {version} of the License"
        )
        variants = (f"{name} version {version}", grant)
        templates += [
            LicenseTemplate(identifier, "copyleft", text) for text in variants
        ]
    for short_name, long_name, terms in _CREATIVE_COMMONS_LICENSES:
        for version in ("3.0", "4.0"):
            variants = (f"CC {short_name} {version}", f"Commons {long_name} {version}")
            templates += [
                LicenseTemplate(f"CC-{short_name}-{version}", terms, text)
                for text in variants
            ]
    for identifier, terms in {
        template.license: template.terms for template in templates
    }.items():
        templates.append(
            LicenseTemplate(identifier, terms, f"License-Identifier: {identifier}")
        )
    return templates
