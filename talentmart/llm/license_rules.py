"""Signatures of licence notices.

Every licence has a label, the keyword that must occur in a text before its rules are tried,
and a pattern of its name in lower-case words with single spaces. Each name is looked for in
several kinds of notice, the most telling first. Identifiers of the SPDX list have rules of
their own. Abbreviations that are also common words or names count only in a notice.
"""

from __future__ import annotations

from typing import NamedTuple

VERSION = r"(?: (?:version|v))?"
NUMBER = rf"{VERSION} v?"
SHORT_NUMBER = r"(?: version)? ?v? ?"
LATER = r"(?: only| or later)?"

# label, keyword, name
NAMES = [
    ("cc-by-nc-nd", "cc by", rf"(?:creative commons )?cc by nc nd{VERSION}(?: \d \d)?"),
    ("cc-by-nc-sa", "cc by", rf"(?:creative commons )?cc by nc sa{VERSION}(?: \d \d)?"),
    ("cc-by-nc", "cc by", rf"(?:creative commons )?cc by nc{VERSION}(?: \d \d)?"),
    ("cc-by-nd", "cc by", rf"(?:creative commons )?cc by nd{VERSION}(?: \d \d)?"),
    ("cc-by-sa", "cc by", rf"(?:creative commons )?cc by sa{VERSION}(?: \d \d)?"),
    ("cc-by", "cc by", rf"(?:creative commons )?cc by{VERSION}(?: \d \d)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons", r"creative commons zero"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public licen[cs]e{NUMBER}3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("lgpl-3.0", "lesser general", rf"(?:gnu )?lesser general public licen[cs]e{NUMBER}3(?: 0)?"),
    ("lgpl-2.1", "lesser general", rf"(?:gnu )?lesser general public licen[cs]e{NUMBER}2 1"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[cs]e"),
    ("gpl-3.0", "general public", rf"(?:gnu )?general public licen[cs]e{NUMBER}3(?: 0)?"),
    ("gpl-2.0", "general public", rf"(?:gnu )?general public licen[cs]e{NUMBER}2(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl{SHORT_NUMBER}3(?: 0)?{LATER}"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{SHORT_NUMBER}3(?: 0)?{LATER}"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{SHORT_NUMBER}2 1{LATER}"),
    ("lgpl-2.0", "lgpl", rf"(?:gnu )?lgpl{SHORT_NUMBER}2(?: 0)?{LATER}"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{SHORT_NUMBER}3(?: 0)?{LATER}"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{SHORT_NUMBER}2(?: 0)?{LATER}"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "fdl", r"gfdl|gnu fdl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("apache-2.0", "apache", rf"apache(?: software)?(?: licen[cs]e)?{NUMBER}2(?: 0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)? licen[cs]e{NUMBER}1 1"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("mit", " mit ", r"(?:the )?mit(?: x11)? licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("0bsd", "0bsd", r"0bsd"),
    ("mpl-2.0", "mozilla", rf"mozilla public licen[cs]e{NUMBER}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public licen[cs]e{NUMBER}1 1"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl-2.0", "eclipse", rf"eclipse public licen[cs]e{NUMBER}2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public licen[cs]e(?:{NUMBER}1(?: 0)?)?"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("isc", " isc ", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic-2.0", "artistic", rf"artistic licen[cs]e{NUMBER}2(?: 0)?"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("psf", "python software", r"python software foundation licen[cs]e"),
    ("php", "php", r"php licen[cs]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "open database", r"open database licen[cs]e"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e"),
    ("pddl", "public domain", r"public domain dedication and licen[cs]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("bsl-1.1", "business source", r"business source licen[cs]e"),
    ("sspl", "server side", r"server side public licen[cs]e"),
    ("elastic", "elastic", r"elastic licen[cs]e"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
]

# label, keyword, abbreviation that has other meanings too
ABBREVIATIONS = [
    ("mit", " mit ", r"mit(?: x11)?"),
    ("isc", " isc ", r"isc"),
    ("zlib", " zlib ", r"zlib(?: libpng)?"),
    ("bsd", " bsd ", r"bsd"),
    ("mpl-2.0", " mpl", rf"mpl{SHORT_NUMBER}2(?: 0)?"),
    ("mpl-1.1", " mpl", rf"mpl{SHORT_NUMBER}1 1"),
    ("mpl", " mpl", r"mpl"),
    ("epl-2.0", " epl", rf"epl{SHORT_NUMBER}2(?: 0)?"),
    ("epl-1.0", " epl", rf"epl(?:{SHORT_NUMBER}1(?: 0)?)?"),
    ("apache-2.0", " asl", rf"asl{SHORT_NUMBER}2(?: 0)?"),
    ("apache", " apache", r"apache"),
    ("eupl", " eupl", rf"eupl(?:{SHORT_NUMBER}1(?: \d)?)?"),
    ("cddl", " cddl", rf"cddl(?:{SHORT_NUMBER}1(?: \d)?)?"),
    ("bsl-1.0", " bsl ", r"bsl 1 0"),
    ("bsl-1.1", " bsl ", r"bsl 1 1"),
    ("bsl-1.1", " busl ", r"busl(?: 1 1)?"),
    ("artistic-2.0", " artistic", r"artistic 2 0"),
    ("psf", " psf", r"psfl?"),
    ("ofl-1.1", " ofl", r"ofl(?: 1 1)?"),
    ("odbl", " odbl", r"odbl(?: 1 0)?"),
    ("odc-by", " odc", r"odc by(?: 1 0)?"),
    ("pddl", " pddl", r"pddl(?: 1 0)?"),
    ("ms-pl", " ms pl ", r"ms pl"),
    ("ms-pl", " mspl ", r"mspl"),
    ("sspl", " sspl", rf"sspl(?:{SHORT_NUMBER}1(?: 0)?)?"),
]

# confidence, what must occur in a text too, pattern with the place of the abbreviation
SHORT_NOTICES = [
    (0.95, "ed under ", r"(?:licen[cs]ed|released|distributed|published|provided|offered|covered)"
           r"(?: to you)? under(?: the)?(?: terms of)?(?: the)? (?:{name})"),
    (0.95, "available", r"available(?: to you)? under(?: the)?(?: terms of)?(?: the)? (?:{name})"),
    (0.55, " licen", r"(?:{name}) licen[cs]ed?"),
    (0.5, " licen", r"licen[cs]e (?:{name})"),
]

# label, its identifiers in the SPDX list
SPDX = {
    "mit": "MIT MIT-0 X11", "isc": "ISC", "zlib": "Zlib", "0bsd": "0BSD", "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause", "bsd-4-clause": "BSD-4-Clause", "apache-2.0": "Apache-2.0",
    "apache-1.1": "Apache-1.1", "apache": "Apache-1.0", "mpl-2.0": "MPL-2.0", "mpl-1.1": "MPL-1.1", "mpl": "MPL-1.0",
    "epl-2.0": "EPL-2.0", "epl-1.0": "EPL-1.0", "agpl-3.0": "AGPL-3.0", "agpl": "AGPL-1.0", "lgpl-3.0": "LGPL-3.0",
    "lgpl-2.1": "LGPL-2.1", "lgpl-2.0": "LGPL-2.0", "gpl-3.0": "GPL-3.0", "gpl-2.0": "GPL-2.0", "gpl": "GPL-1.0",
    "gfdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3", "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2", "cddl": "CDDL-1.0 CDDL-1.1",
    "bsl-1.0": "BSL-1.0", "bsl-1.1": "BUSL-1.1", "unlicense": "Unlicense", "wtfpl": "WTFPL",
    "artistic-2.0": "Artistic-2.0", "artistic": "Artistic-1.0", "psf": "PSF-2.0 Python-2.0", "php": "PHP-3.0 PHP-3.01",
    "ofl-1.1": "OFL-1.1", "odbl": "ODbL-1.0", "odc-by": "ODC-By-1.0", "pddl": "PDDL-1.0", "ms-pl": "MS-PL",
    "sspl": "SSPL-1.0", "elastic": "Elastic-2.0", "cc0": "CC0-1.0",
    **{f"cc-{kind}": " ".join(f"CC-{kind}-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0"))
       for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")},
}

# confidence, pattern with the place of the name
NOTICES = [
    (1.0, r"spdx licen[cs]e identifier {name}"),
    (0.95, r"(?:licen[cs]ed|released|distributed|published|available|provided|offered|covered)"
           r"(?: to you)?(?: under| by| with)(?: the)?(?: terms of)?(?: the)?(?: a)? {name}"),
    (0.9, r"(?:subject to|in accordance with|as permitted by)(?: the)?(?: terms of)?(?: the)? {name}"),
    (0.6, r"{name}"),
]

# label, keyword, confidence, pattern of texts that name no licence
PHRASES = [
    ("mit", "permission is hereby", 0.9, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", 0.9, r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", 0.9, r"redistribution and use in source and binary forms"),
    ("reserved", "reserved", 0.8, r"all rights (?:are )?reserved(?: worldwide)?"),
    ("reserved", "reserved", 0.7, r"(?:no|some) rights reserved"),
    ("reserved", "reproduc", 0.7, r"may not be reproduced(?: in whole or in part)? without"),
    ("proprietary", "proprietary", 0.7, r"proprietary and confidential"),
    ("copyright", "copyright", 0.4, r"copyright(?: c)? (?:19|20)\d\d"),
]


class Rule(NamedTuple):
    """A pattern, and two texts that occur wherever it matches."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    cue: str = ""


def spdx_rules() -> list[Rule]:
    """One rule per identifier, which may stand anywhere in an expression of identifiers."""
    plain = lambda name: name.lower().replace("-", " ").replace(".", " ")
    words = r"(?:[a-z0-9]{1,12} )?" * 10
    before = f"(?<=spdx license identifier |spdx license identifier {words}(?:or|and) )"
    return [Rule(label, "spdx", f"{before}{plain(name)}{LATER}(?= )", 1.0)
            for label, names in SPDX.items() for name in names.split()]


def rules() -> list[Rule]:
    """All signatures, the first to be tried first: by kind of notice, then as listed."""
    cue = lambda name: " licen" if " licen[cs]e" in name.replace("(?: licen[cs]e)?", "") else ""
    named = [Rule(label, keyword, notice.replace("{name}", f"(?:{name})"), confidence, cue(name))
             for confidence, notice in NOTICES for label, keyword, name in NAMES]
    short = [Rule(label, keyword, notice.replace("{name}", f"(?:{name})"), confidence, cue)
             for confidence, cue, notice in SHORT_NOTICES for label, keyword, name in ABBREVIATIONS]
    return sorted(spdx_rules() + named + short + [Rule(l, k, p, c) for l, k, c, p in PHRASES], key=lambda r: -r.confidence)
