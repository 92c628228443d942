"""License text templates used by the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and the label assigned to its matches. A ``min_score`` of 1 requires a word-for-word match."""

    label: str
    text: str
    min_score: float = 1.0


# The names of the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "mit license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("gpl", "general public license"),
)

# Additional license names, plus the standard "all rights reserved" statement.
OTHER_PHRASES = (
    LicenseTemplate("agpl", "affero general public license"),
    LicenseTemplate("lgpl", "lesser general public license"),
    LicenseTemplate("bsd", "bsd license"),
    LicenseTemplate("mpl", "mozilla public license"),
    LicenseTemplate("cc", "creative commons"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
    LicenseTemplate("cc-by-nd", "cc by nd"),
    LicenseTemplate("cc-by-sa", "cc by sa"),
    LicenseTemplate("rights-reserved", "all rights reserved"),
)

# The opening text of standard license notices. These are often slightly reworded, so they use fuzzy matching.
NOTICES = tuple(
    LicenseTemplate(label, text, min_score=0.75)
    for label, text in {
        "mit": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction'
        ),
        "apache": (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License. You may obtain a copy of the License at"
        ),
        "gpl": (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"
        ),
        "bsd": (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"
        ),
        "isc": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear"
        ),
        "mpl": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one at"
        ),
        "unlicense": (
            "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
            "modify, publish, use, compile, sell, or distribute this software"
        ),
    }.items()
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
