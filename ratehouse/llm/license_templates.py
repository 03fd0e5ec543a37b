"""Text templates for detecting common licenses by name or standard notice."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# The phrases that every report counts separately.
BASE_PHRASES = (
    Template("mit", "under the MIT license", exact=True),
    Template("apache-2", "Apache License, Version 2", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
)

# License names require an exact match, because changing one word can identify a different license.
NAMES = tuple(
    Template(label, text, exact=True)
    for label, text in [
        ("agpl-3", "GNU Affero General Public License, version 3"),
        ("all-rights-reserved", "All rights reserved"),
        ("bsd", "BSD 2-Clause"),
        ("bsd", "BSD 3-Clause"),
        ("cc-by", "CC BY 4.0"),
        ("cc-by", "Creative Commons Attribution 4.0"),
        ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
        ("cc-by-nd", "CC BY-ND"),
        ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
        ("cc-by-sa", "CC BY-SA"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
        ("cc0", "CC0 1.0"),
        ("gpl-2", "GNU General Public License, version 2"),
        ("gpl-3", "GNU General Public License, version 3"),
        ("lgpl", "GNU Lesser General Public License"),
        ("mpl-2", "Mozilla Public License, version 2"),
    ]
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

# The opening sentences of the licenses' standard notices, which are often quoted with small changes.
NOTICES = (
    Template("agpl-3", _GNU_NOTICE.format("Affero General", 3)),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template("gpl-2", _GNU_NOTICE.format("General", 2)),
    Template("gpl-3", _GNU_NOTICE.format("General", 3)),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    Template("lgpl", _GNU_NOTICE.format("Lesser General", 2.1)),
    Template("lgpl", _GNU_NOTICE.format("Lesser General", 3)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = BASE_PHRASES + NAMES + NOTICES
