"""Licence notices in their original wording and punctuation."""

import pytest

from postpulse.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_3 = f"""{BSD_2}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
"""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivs",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
ORIGINALS = [
    ("LGPL-2.1-or-later", LGPL),
    ("LGPL-2.0-or-later", LGPL.replace("Lesser", "Library").replace("2.1", "2")),
    ("LGPL-3.0-or-later", LGPL.replace("2.1", "3")),
    ("AGPL-3.0-or-later", GPL_3.replace("GNU General", "GNU Affero General")),
    ("MPL-2.0", MPL),
    ("ISC", ISC),
    ("0BSD", ISC.replace(", provided that the above\ncopyright notice and this permission notice appear in all copies", "")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("GPL-2.0-only", "It is distributed under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.0-only", "SPDX-License-Identifier: LGPL-2.0-only"),
    ("LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("LGPL-3.0-only", "Licensed under the LGPLv3."),
    ("LGPL-3.0-or-later", "Released under LGPLv3+."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License v3.0."),
    ("MPL-1.1", "Licensed under the MPL 1.1."),
    ("EPL-1.0", "Licensed under the Eclipse Public License 1.0."),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0."),
    ("Zlib", "Released under the zlib license."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *[
        (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} Unported License.")
        for short, name in CC_NAMES.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    ],
    ("CC-BY-NC-SA-3.0", "Licensed under CC BY-NC-SA 3.0."),
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-or-later", GPL_3),
    ("GPL-3.0-or-later", GPL_3.replace("This program", "Example")),
    ("GPL-2.0-or-later", GPL_2),
    ("GPL-2.0-or-later", GPL_2.replace("Foundation;", "Foundation,")),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("All-Rights-Reserved", "All rights reserved."),
]


@pytest.mark.parametrize("name, text", ORIGINALS)
def test_original_wording(name, text):
    comment = "".join(f"# {line}\n" for line in f"Example, a program\n\n{text}".splitlines())
    for notice in (text, f"Example, a program\n\n{text}\nMore text.", comment):
        assert licences.match_rules(licences.sentence_ids(notice)) == ([name], [])


def test_every_licence_has_an_original():
    assert {name for name, _ in licences.RULES} == {name for name, _ in ORIGINALS}


def test_unknown_and_several_licences():
    scan = lambda text: licences.match_rules(licences.sentence_ids(text))
    assert scan("This file is licensed under the Example Garden License.") == ([], ["this file is licensed under the example garden license"])
    assert scan("SPDX-License-Identifier: Garden-1.0") == ([], ["spdx license identifier garden 1 0"])
    assert scan("Licensed under either of the Apache License, Version 2.0 or the MIT license.") == (["Apache-2.0", "MIT"], [])
    tail = """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS. See the GNU General Public License for more details. The terms of this license apply."""
    assert scan(tail) == ([], []) and scan("The book was published under a new title, without a licence.") == ([], [])


BSD_TAIL = " may be used to endorse or promote products derived from this software without specific prior written permission."


@pytest.mark.parametrize("names", [
    "Neither the name of Example Inc. nor the names of its contributors", "Neither the name of the University nor the names of its contributors",
    "Neither the name of Example nor the names of its\n   contributors",
])
def test_bsd_with_the_name_of_its_holder(names):
    assert licences.match_rules(licences.sentence_ids(f"{BSD_2}\n3. {names}{BSD_TAIL}\n"))[0] == ["BSD-3-Clause"]


@pytest.mark.parametrize(("title", "licence"), [
    ("Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/", "Apache-2.0"),
    ("GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007", "GPL-3.0-only"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007", "AGPL-3.0-only"),
    ("Mozilla Public License Version 2.0\n==================================", "MPL-2.0"),
])
def test_headings_of_whole_licences(title, licence):
    assert licences.match_rules(licences.sentence_ids(f"\n   {title}\n\n   Terms follow here.\n"))[0] == [licence]


@pytest.mark.parametrize(("text", "found"), [
    ("Not licensed under the MIT license.", []), ("It isn't released under the MIT license.", []), ("This is no longer distributed under the GPL 3.0.", []),
    ("Not only licensed under the MIT license.", ["MIT"]), ("Do not copy it. Licensed under the MIT license.", ["MIT"]),
])
def test_denied_licences(text, found):
    assert licences.match_rules(licences.sentence_ids(text)) == (found, [])
