"""Default notice templates for license detection."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier, if there is one."""

    license: str
    category: str
    text: str


def _make_templates(
    license_id: str, category: str, *texts: str
) -> list[LicenseTemplate]:
    return [LicenseTemplate(license_id, category, text) for text in texts]


def _gnu_templates(license_id: str, name: str, version: str) -> list[LicenseTemplate]:
    return _make_templates(
        license_id,
        "copyleft",
        f"under the {name}, version {version}",
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License",
    )


def _creative_commons_templates(
    terms: str, category: str, name: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{terms}-{version}", category, text)
        for version in ("3.0", "4.0")
        for text in (f"CC {terms} {version}", f"Creative Commons {name} {version}")
    ]


# Standard license notices and their common short forms.
TEMPLATES = (
    *_make_templates("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    *_make_templates(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_make_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    *_make_templates(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0"
    ),
    *_make_templates(
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    *_make_templates(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    *_creative_commons_templates("BY", "permissive", "Attribution"),
    *_make_templates(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_creative_commons_templates("BY-SA", "copyleft", "Attribution-ShareAlike"),
    *_creative_commons_templates(
        "BY-NC", "non-commercial", "Attribution-NonCommercial"
    ),
    *_creative_commons_templates(
        "BY-NC-SA", "non-commercial", "Attribution-NonCommercial-ShareAlike"
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "non-commercial", "Attribution-NonCommercial-NoDerivatives"
    ),
    *_make_templates("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
