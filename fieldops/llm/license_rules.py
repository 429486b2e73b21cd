"""Signature rules for licenses, as regexes over lower-case words parted by single spaces.

Each line of a table reads ``label | keyword | regex``. A rule is only tried on texts that contain its
keyword, so every match of the regex must contain it, and every keyword contains one of ``ANCHORS``.
"""

from __future__ import annotations

from typing import NamedTuple

# Parts of words without which no rule can match. They are looked for in every text.
ANCHORS = ("licen", "gpl", "creative commons", "cc by", "cc0", "public domain", "copyleft", "copyright",
           "rights reserved", "permission", "warrant", "redistribut", "spdx", "unlicense", "wtfpl")

# Names of licenses. Each also gives a grant rule: the name after words such as "released under the".
NAMES = """
mit                | mit licen               | mit licen[cs]e
mit                | expat licen             | expat licen[cs]e
mit-0              | mit no attribution licen | mit no attribution licen[cs]e
x11                | x11 licen               | x11 licen[cs]e
isc                | isc licen               | isc licen[cs]e
0bsd               | zero clause bsd licen   | zero clause bsd licen[cs]e
0bsd               | 0bsd licen              | 0bsd licen[cs]e
bsd                | bsd licen               | bsd licen[cs]e
bsd                | bsd style licen         | bsd style licen[cs]e
bsd-2-clause       | clause bsd licen        | (?:2|two) clause bsd licen[cs]e
bsd-2-clause       | simplified bsd licen    | simplified bsd licen[cs]e
bsd-2-clause       | freebsd licen           | freebsd licen[cs]e
bsd-2-clause       | bsd 2 clause licen      | bsd 2 clause licen[cs]e
bsd-3-clause       | clause bsd licen        | (?:3|three) clause bsd licen[cs]e
bsd-3-clause       | new bsd licen           | new bsd licen[cs]e
bsd-3-clause       | modified bsd licen      | modified bsd licen[cs]e
bsd-3-clause       | revised bsd licen       | revised bsd licen[cs]e
bsd-3-clause       | bsd 3 clause licen      | bsd 3 clause licen[cs]e
bsd-4-clause       | clause bsd licen        | (?:4|four) clause bsd licen[cs]e
bsd-4-clause       | original bsd licen      | original bsd licen[cs]e
apache             | apache licen            | apache licen[cs]e
apache             | apache software licen   | apache software licen[cs]e
apache-1.1         | apache software licen   | apache software licen[cs]e (?:version |v )?1 1
apache-2.0         | apache licen            | apache licen[cs]e (?:version |v )?2(?: 0)?
apache-2.0         | apache licen            | apache licen[cs]e v2(?: 0)?
apache-2.0         | apache 2 0 licen        | apache 2 0 licen[cs]e
gpl                | general public licen    | (?:gnu )?general public licen[cs]e
gpl                | gnu gpl                 | gnu gpl
gpl-1.0            | general public licen    | (?:gnu )?general public licen[cs]e (?:version |v )1(?: 0)?
gpl-2.0            | general public licen    | (?:gnu )?general public licen[cs]e (?:version |v )?2(?: 0)?
gpl-2.0            | general public licen    | (?:gnu )?general public licen[cs]e v2(?: 0)?
gpl-2.0            | gplv2                   | (?:gnu )?gplv2(?: 0)?
gpl-2.0            | gpl 2                   | (?:gnu )?gpl 2(?: 0)?
gpl-2.0            | gpl v                   | (?:gnu )?gpl (?:v2|version 2|v 2)(?: 0)?
gpl-2.0-or-later   | general public licen    | (?:gnu )?general public licen[cs]e (?:version |v )?2(?: 0)? or (?:any )?later(?: version)?
gpl-3.0            | general public licen    | (?:gnu )?general public licen[cs]e (?:version |v )?3(?: 0)?
gpl-3.0            | general public licen    | (?:gnu )?general public licen[cs]e v3(?: 0)?
gpl-3.0            | gplv3                   | (?:gnu )?gplv3(?: 0)?
gpl-3.0            | gpl 3                   | (?:gnu )?gpl 3(?: 0)?
gpl-3.0            | gpl v                   | (?:gnu )?gpl (?:v3|version 3|v 3)(?: 0)?
gpl-3.0-or-later   | general public licen    | (?:gnu )?general public licen[cs]e (?:version |v )?3(?: 0)? or (?:any )?later(?: version)?
lgpl               | lesser general public licen  | (?:gnu )?lesser general public licen[cs]e
lgpl               | library general public licen | (?:gnu )?library general public licen[cs]e
lgpl               | gnu lgpl                | gnu lgpl
lgpl-2.0           | library general public licen | (?:gnu )?library general public licen[cs]e (?:version |v )?2(?: 0)?
lgpl-2.1           | lesser general public licen  | (?:gnu )?lesser general public licen[cs]e (?:version |v )?2 1
lgpl-2.1           | lgplv2 1                | (?:gnu )?lgplv2 1
lgpl-2.1           | lgpl 2 1                | (?:gnu )?lgpl 2 1
lgpl-3.0           | lesser general public licen  | (?:gnu )?lesser general public licen[cs]e (?:version |v )?3(?: 0)?
lgpl-3.0           | lgplv3                  | (?:gnu )?lgplv3(?: 0)?
lgpl-3.0           | lgpl 3                  | (?:gnu )?lgpl 3(?: 0)?
agpl               | affero general public licen  | (?:gnu )?affero general public licen[cs]e
agpl               | gnu agpl                | gnu agpl
agpl-3.0           | affero general public licen  | (?:gnu )?affero general public licen[cs]e (?:version |v )?3(?: 0)?
agpl-3.0           | agplv3                  | (?:gnu )?agplv3(?: 0)?
agpl-3.0           | agpl 3                  | (?:gnu )?agpl 3(?: 0)?
gfdl               | free documentation licen     | (?:gnu )?free documentation licen[cs]e
gfdl-1.2           | free documentation licen     | (?:gnu )?free documentation licen[cs]e (?:version |v )?1 2
gfdl-1.3           | free documentation licen     | (?:gnu )?free documentation licen[cs]e (?:version |v )?1 3
mpl                | mozilla public licen    | mozilla public licen[cs]e
mpl-1.1            | mozilla public licen    | mozilla public licen[cs]e (?:version |v )?1 1
mpl-2.0            | mozilla public licen    | mozilla public licen[cs]e (?:version |v )?2(?: 0)?
epl                | eclipse public licen    | eclipse public licen[cs]e
epl-1.0            | eclipse public licen    | eclipse public licen[cs]e (?:version |v )?1(?: 0)?
epl-2.0            | eclipse public licen    | eclipse public licen[cs]e (?:version |v )?2(?: 0)?
edl-1.0            | eclipse distribution licen   | eclipse distribution licen[cs]e(?: (?:version |v )?1(?: 0)?)?
cddl               | development and distribution licen | common development and distribution licen[cs]e
cddl-1.0           | development and distribution licen | common development and distribution licen[cs]e (?:version |v )?1 0
cddl-1.1           | development and distribution licen | common development and distribution licen[cs]e (?:version |v )?1 1
cpl-1.0            | common public licen     | common public licen[cs]e(?: (?:version |v )?1(?: 0)?)?
eupl               | european union public licen  | european union public licen[cs]e
eupl-1.2           | european union public licen  | european union public licen[cs]e (?:version |v )?1 2
artistic           | artistic licen          | artistic licen[cs]e
artistic-1.0       | artistic licen          | artistic licen[cs]e (?:version |v )?1(?: 0)?
artistic-2.0       | artistic licen          | artistic licen[cs]e (?:version |v )?2(?: 0)?
bsl-1.0            | boost software licen    | boost software licen[cs]e(?: (?:version |v )?1(?: 0)?)?
busl-1.1           | business source licen   | business source licen[cs]e(?: (?:version |v )?1 1)?
sspl-1.0           | server side public licen     | server side public licen[cs]e(?: (?:version |v )?1)?
elastic-2.0        | elastic licen           | elastic licen[cs]e(?: (?:version |v )?2(?: 0)?)?
zlib               | zlib licen              | zlib licen[cs]e
zlib               | zlib libpng licen       | zlib libpng licen[cs]e
libpng             | libpng licen            | libpng licen[cs]e
openssl            | openssl licen           | openssl licen[cs]e
curl               | curl licen              | curl licen[cs]e
php-3.01           | php licen               | php licen[cs]e(?: (?:version |v )?3 01)?
python-2.0         | python licen            | python licen[cs]e
psf-2.0            | python software foundation licen | python software foundation licen[cs]e(?: (?:version |v )?2)?
ruby               | ruby licen              | ruby licen[cs]e
postgresql         | postgresql licen        | postgresql licen[cs]e
vim                | vim licen               | vim licen[cs]e
ncsa               | open source licen       | (?:university of illinois|ncsa) (?:ncsa )?open source licen[cs]e
afl-3.0            | academic free licen     | academic free licen[cs]e(?: (?:version |v )?3(?: 0)?)?
osl-3.0            | open software licen     | open software licen[cs]e(?: (?:version |v )?3(?: 0)?)?
ms-pl              | microsoft public licen  | microsoft public licen[cs]e
ms-rl              | microsoft reciprocal licen   | microsoft reciprocal licen[cs]e
ofl-1.1            | open font licen         | (?:sil )?open font licen[cs]e(?: (?:version |v )?1 1)?
mulanpsl-2.0       | mulan permissive software licen | mulan permissive software licen[cs]e(?: (?:version |v )?2)?
cecill             | cecill licen            | cecill licen[cs]e
cecill-2.1         | cecill free software licen   | cecill free software licen[cs]e(?: (?:version |v )?2 1)?
upl-1.0            | universal permissive licen   | universal permissive licen[cs]e(?: (?:version |v )?1(?: 0)?)?
blueoak-1.0.0      | blue oak model licen    | blue oak model licen[cs]e(?: 1 0 0)?
odbl-1.0           | open database licen     | (?:odc )?open database licen[cs]e(?: (?:version |v )?1(?: 0)?)?
odc-by-1.0         | open data commons attribution licen | open data commons attribution licen[cs]e(?: (?:version |v )?1(?: 0)?)?
ogl-uk-3.0         | open government licen   | open government licen[cs]e(?: (?:version |v )?3(?: 0)?)?
etalab-2.0         | open licen              | etalab open licen[cs]e(?: 2 0)?
llama-community    | community licen         | llama (?:2 |3 |3 1 )?community licen[cs]e
openrail           | rail licen              | (?:creativeml )?open ?rail licen[cs]e
wtfpl              | wtfpl                   | wtfpl(?: (?:version |v )?2)?
unlicense          | the unlicense           | the unlicense
cc0-1.0            | cc0                     | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc                 | creative commons        | creative commons(?: licen[cs]e)?
cc-by              | cc by                   | cc by
cc-by              | creative commons attribution | creative commons attribution(?: licen[cs]e)?
cc-by-2.0          | cc by                   | cc by 2 0
cc-by-2.5          | cc by                   | cc by 2 5
cc-by-3.0          | cc by                   | cc by 3 0
cc-by-4.0          | cc by                   | cc by 4 0
cc-by-3.0          | creative commons attribution | creative commons attribution 3 0(?: (?:unported|international))?(?: licen[cs]e)?
cc-by-4.0          | creative commons attribution | creative commons attribution 4 0(?: international)?(?: licen[cs]e)?
cc-by-sa           | cc by sa                | cc by sa
cc-by-sa-2.0       | cc by sa                | cc by sa 2 0
cc-by-sa-2.5       | cc by sa                | cc by sa 2 5
cc-by-sa-3.0       | cc by sa                | cc by sa 3 0
cc-by-sa-4.0       | cc by sa                | cc by sa 4 0
cc-by-sa           | creative commons attribution share | creative commons attribution share ?alike(?: licen[cs]e)?
cc-by-sa-3.0       | creative commons attribution share | creative commons attribution share ?alike 3 0(?: unported)?(?: licen[cs]e)?
cc-by-sa-4.0       | creative commons attribution share | creative commons attribution share ?alike 4 0(?: international)?(?: licen[cs]e)?
cc-by-nc           | cc by nc                | cc by nc
cc-by-nc-2.0       | cc by nc                | cc by nc 2 0
cc-by-nc-3.0       | cc by nc                | cc by nc 3 0
cc-by-nc-4.0       | cc by nc                | cc by nc 4 0
cc-by-nc           | creative commons attribution non | creative commons attribution non ?commercial(?: licen[cs]e)?
cc-by-nc-4.0       | creative commons attribution non | creative commons attribution non ?commercial 4 0(?: international)?(?: licen[cs]e)?
cc-by-nd           | cc by nd                | cc by nd
cc-by-nd-3.0       | cc by nd                | cc by nd 3 0
cc-by-nd-4.0       | cc by nd                | cc by nd 4 0
cc-by-nd           | creative commons attribution no | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: licen[cs]e)?
cc-by-nc-sa        | cc by nc sa             | cc by nc sa
cc-by-nc-sa-3.0    | cc by nc sa             | cc by nc sa 3 0
cc-by-nc-sa-4.0    | cc by nc sa             | cc by nc sa 4 0
cc-by-nc-sa        | creative commons attribution non | creative commons attribution non ?commercial share ?alike(?: licen[cs]e)?
cc-by-nc-sa-4.0    | creative commons attribution non | creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: licen[cs]e)?
cc-by-nc-nd        | cc by nc nd             | cc by nc nd
cc-by-nc-nd-3.0    | cc by nc nd             | cc by nc nd 3 0
cc-by-nc-nd-4.0    | cc by nc nd             | cc by nc nd 4 0
cc-by-nc-nd        | creative commons attribution non | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: licen[cs]e)?
"""

# Sentences that stand in the text or the notice of one license only.
WORDINGS = """
mit                | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
isc                | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd                | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause       | permission              | neither the name of (?:\\S+ ){1,12}may be used to endorse or promote products derived from this software without specific prior written permission
apache-2.0         | you may not use this file except in compliance with the licen | you may not use this file except in compliance with the licen[cs]e
apache-2.0         | apache org licen        | www apache org licen[cs]es license 2 0
gpl                | redistribute it and or modify | you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl               | redistribute it and or modify | you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e
agpl               | redistribute it and or modify | you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gpl                | gnu org licen           | www gnu org licen[cs]es(?: gpl(?: html)?)?
mpl-2.0            | subject to the terms of the mozilla public licen | subject to the terms of the mozilla public licen[cs]e v 2 0
bsl-1.0            | permission is hereby granted free of charge | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
wtfpl              | public licen            | do what the fuck you want to public licen[cs]e
unlicense          | released into the public domain | free and unencumbered software released into the public domain
ofl-1.1            | licensed under the sil open font licen | this font software is licensed under the sil open font licen[cs]e
"""

# Words about rights that name no license.
HINTS = """
public-domain      | public domain           | (?:released into|dedicated to|placed in|in) the public domain
public-domain      | public domain dedication | public domain dedication
copyleft           | copyleft                | copyleft
all-rights-reserved | all rights reserved    | all rights reserved
all-rights-reserved | alle rechte vorbehalten copyright | alle rechte vorbehalten copyright
proprietary        | proprietary licen       | proprietary licen[cs]e
commercial         | commercial licen        | commercial licen[cs]e
no-redistribution  | redistribut             | redistribution (?:is )?(?:prohibited|not permitted|forbidden)
no-redistribution  | redistribut             | (?:may|must) not be redistributed
with-permission    | permission              | (?:reproduced|reprinted|used) (?:with|by) (?:kind )?permission
as-is              | warrant                 | provided as is without (?:any )?warrant(?:y|ies)
as-is              | warrant                 | without warrant(?:y|ies) of any kind
copyright-notice   | copyright               | copyright (?:c )?(?:19|20)[0-9]{2}
unknown-license    | licensed under          | licensed under
unknown-license    | licen                   | (?:see|read) (?:the )?licen[cs]e(?: file)?
"""

# Identifiers that may follow "SPDX-License-Identifier:", besides the versions that names have.
TAGS = """
mit apache-2.0 gpl-2.0 gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0-only gpl-3.0-or-later lgpl-2.1 lgpl-2.1-only
lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-only lgpl-3.0-or-later agpl-3.0 agpl-3.0-only agpl-3.0-or-later bsd-2-clause
bsd-3-clause isc mpl-2.0 epl-2.0 cc0-1.0 cc-by-4.0 cc-by-sa-4.0 unlicense zlib bsl-1.0 0bsd ofl-1.1 wtfpl
"""

GRANT = "(?:licen[cs]ed|released|distributed|available|published|provided|shared|covered) (?:under|by) (?:a |an |the )?(?:terms of (?:a |an |the )?)?"


class Rule(NamedTuple):
    """``priority`` decides between rules that find the same words; ``sure`` is from 0 to 1."""

    label: str
    priority: int
    sure: float
    keyword: str
    regex: str


def _lines(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]


def license_rules() -> list[Rule]:
    """All rules: hints, names, grants and wordings, then identifiers, in rising priority."""
    rules = [Rule(label, 1, 0.3, keyword, regex) for label, keyword, regex in _lines(HINTS)]
    for label, keyword, regex in _lines(NAMES):
        rules += [Rule(label, 2, 0.7, keyword, regex), Rule(label, 3, 0.95, keyword, GRANT + regex)]
    rules += [Rule(label, 3, 0.95, keyword, regex) for label, keyword, regex in _lines(WORDINGS)]
    return rules + [Rule(tag, 4, 1.0, "spdx license identifier", "spdx license identifier " + tag.replace("-", " ").replace(".", " "))
                    for tag in TAGS.split()]
