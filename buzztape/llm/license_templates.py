"""Default license scan templates: license names and standard notices."""

from __future__ import annotations

from typing import NamedTuple

# Template kinds. Names must match word for word, while notices allow fuzzy matches.
BASE, NAME, NOTICE = "base", "name", "notice"


class Template(NamedTuple):
    """Reference text that identifies the license `label`. Matching ignores case and punctuation."""

    label: str
    kind: str
    text: str


# The four common license families. Their matches are also counted separately.
BASE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

OTHER_NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2-clause": "bsd-2-clause",
    "bsd 3-clause": "bsd-3-clause",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc0 1.0": "cc0",
    "all rights reserved": "all-rights-reserved",
}

_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
    Public License as published by the Free Software Foundation, either version 3 of the License,
    or (at your option) any later version."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The grant text of each license. Warranty disclaimers are omitted because they are too similar.
NOTICES = {
    "gpl": _GNU_GRANT.format("General"),
    "lgpl": _GNU_GRANT.format("Lesser General"),
    "agpl": _GNU_GRANT.format("Affero General"),
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions:""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
}

TEMPLATES = (
    *(Template(label, BASE, name) for name, label in BASE_NAMES.items()),
    *(Template(label, NAME, name) for name, label in OTHER_NAMES.items()),
    *(Template(label, NOTICE, text) for label, text in NOTICES.items()),
)
