"""The standard wording of common license notices, by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for one ``form`` of a ``license``, such as a one-line notice or a header."""

    license: str
    form: str
    text: str


# License names as they appear after "licensed under" and its variants.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}
_NOTICE_VERBS = ("licensed", "released", "distributed")

# Title and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation, either version {} of the License"
)

# Creative Commons license variants and the full names of their terms.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERM_NAMES = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
# License clauses that grant or reserve rights.
_LICENSE_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def standard_templates() -> list[LicenseTemplate]:
    """Build templates for the one-line notices, SPDX tags and grant clauses of common licenses."""
    names = dict(_LICENSE_NAMES)
    grants = dict(_LICENSE_GRANTS)
    for license_id, (title, version) in _GNU_LICENSES.items():
        names[license_id] = [f"the {title}, version {version}"]
        grants[license_id] = _GNU_HEADER.format(title, version)
    for code in _CC_VARIANTS:
        terms = "-".join(_CC_TERM_NAMES[term] for term in code.split("-"))
        names[f"CC-{code}-4.0"] = [f"CC {code} 4.0", f"a Creative Commons {terms} 4.0"]

    templates = [LicenseTemplate(name, "grant", text) for name, text in grants.items()]
    for license_id, aliases in names.items():
        tag = f"SPDX-License-Identifier: {license_id}"
        notices = [f"{verb} under {name}" for verb in _NOTICE_VERBS for name in aliases]
        templates.append(LicenseTemplate(license_id, "tag", tag))
        templates += [LicenseTemplate(license_id, "notice", text) for text in notices]
    return templates
