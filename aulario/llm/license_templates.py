"""Templates for common license notices and opening clauses, and a loader for full license texts."""

from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import SparkSession


class Template(NamedTuple):
    """Reference text used to detect a license. ``license`` is its SPDX identifier, if it has one.

    ``required`` phrases (three words or more) distinguish similar licenses and must match exactly.
    """

    license: str
    name: str
    text: str
    required: tuple[str, ...] = ()


def read_templates(spark: SparkSession, directory: str) -> list[Template]:
    """Read full license texts from a directory, using each file name as the license identifier."""
    files = spark.read.text(directory, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    return [
        Template(PurePosixPath(path).name.removesuffix(".txt"), "text", text)
        for path, text in sorted(files.collect())
    ]


def _exact_match_template(spdx: str, name: str, text: str) -> Template:
    return Template(spdx, name, text, (text,))


# Creative Commons license conditions, keyed by abbreviation.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
APACHE_VERSIONS = ("1.1", "2.0")
MOZILLA_VERSIONS = ("1.0", "1.1", "2.0")

# GNU license titles and versions, keyed by SPDX identifier.
GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_BASE_TEMPLATES = (
    Template("Proprietary", "notice", "All rights reserved."),
    Template("MIT", "notice", "under the MIT License"),
    Template(
        "MIT",
        "grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    *(
        _exact_match_template(f"Apache-{v}", "notice", f"Apache License, Version {v}")
        for v in APACHE_VERSIONS
    ),
    Template(
        "Apache-2.0",
        "header",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License, Version 2.0",),
    ),
    Template(
        "BSD",
        "grant",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "ISC",
        "grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    *(
        _exact_match_template(f"MPL-{v}", "header", f"Mozilla Public License, v. {v}")
        for v in MOZILLA_VERSIONS
    ),
    *(
        _exact_match_template(
            f"MPL-{v}", "title", f"Mozilla Public License Version {v}"
        )
        for v in MOZILLA_VERSIONS
    ),
    Template(
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "notice", "CC0 1.0 Universal"),
    *(
        _exact_match_template(spdx, "notice", f"{title}, version {version}")
        for spdx, (title, version) in GNU.items()
    ),
    *(
        Template(
            spdx,
            "header",
            f"you can redistribute it and/or modify it under the terms of the {title} as published "
            f"by the Free Software Foundation, either version {version}",
            (title, f"either version {version}"),
        )
        for spdx, (title, version) in GNU.items()
    ),
    *(
        _exact_match_template(
            f"CC-{abbreviation}-{version}", name, f"{prefix} {version}"
        )
        for abbreviation, title in CREATIVE_COMMONS.items()
        for version in CREATIVE_COMMONS_VERSIONS
        for name, prefix in [
            ("notice", f"CC {abbreviation}"),
            ("title", f"Creative Commons {title}"),
        ]
    ),
)

_NON_SPDX_LICENSES = {"Proprietary", "BSD"}
_IDENTIFIERS = {
    "BSD-2-Clause",
    "BSD-3-Clause",
    *(template.license for template in _BASE_TEMPLATES),
}

TEMPLATES = _BASE_TEMPLATES + tuple(
    _exact_match_template(spdx, "identifier", f"SPDX-License-Identifier: {spdx}")
    for spdx in sorted(_IDENTIFIERS - _NON_SPDX_LICENSES)
)
