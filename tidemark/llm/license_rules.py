"""Signature rules for licence mentions, written over lower-case words separated by single spaces.

Punctuation and line breaks are gone before matching, so "GPL-2.0+" reads "gpl 2 0" and
"apache.org/licenses/LICENSE-2.0" reads "apache org licenses license 2 0".
"""

from __future__ import annotations

from typing import NamedTuple

VERSION = r"(?: v| version)? ?"

# label: (keyword, names, identifiers, addresses); each is a pattern of its own.
LICENCES = {
    "gpl": ("gpl|general public", r"gnu gpl|gpl|gnu general public licen[sc]e|general public licen[sc]e", "gpl", r"gnu org (?:licenses|copyleft) gpl"),
    "gpl-1.0": ("gpl|general public", rf"(?:gpl|general public licen[sc]e){VERSION}1(?: 0)?", "gpl 1 0", r"gnu org licenses (?:old licenses )?gpl 1 0"),
    "gpl-2.0": ("gpl|general public", rf"(?:gpl|general public licen[sc]e){VERSION}2(?: 0)?", "gpl 2 0", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    "gpl-3.0": ("gpl|general public", rf"(?:gpl|general public licen[sc]e){VERSION}3(?: 0)?", "gpl 3 0", r"gnu org licenses gpl 3 0"),
    "lgpl": ("lgpl|lesser general|library general", r"gnu lgpl|lgpl|(?:gnu )?(?:lesser|library) general public licen[sc]e", "lgpl", r"gnu org (?:licenses|copyleft) lgpl"),
    "lgpl-2.1": ("lgpl|lesser general", rf"(?:lgpl|lesser general public licen[sc]e){VERSION}2 1", "lgpl 2 1", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    "lgpl-3.0": ("lgpl|lesser general", rf"(?:lgpl|lesser general public licen[sc]e){VERSION}3(?: 0)?", "lgpl 3 0", r"gnu org licenses lgpl 3 0"),
    "agpl-3.0": ("agpl|affero", rf"(?:agpl|(?:gnu )?affero general public licen[sc]e)(?:{VERSION}3(?: 0)?)?", "agpl 3 0", r"gnu org licenses agpl"),
    "gfdl": ("gfdl|free documentation", r"gfdl|(?:gnu )?free documentation licen[sc]e", r"gfdl 1 \d", r"gnu org (?:licenses|copyleft) fdl"),
    "apache": ("apache", r"apache licen[sc]e|apache software licen[sc]e", "apache", r"apache org licenses"),
    "apache-1.1": ("apache", rf"apache (?:software )?licen[sc]e{VERSION}1 1", "apache 1 1", r"apache org licenses license 1 1"),
    "apache-2.0": ("apache", rf"apache (?:(?:software )?licen[sc]e)?{VERSION}2(?: 0)?", "apache 2 0", r"apache org licenses license 2 0"),
    "mit": ("mit", r"mit licen[sc]ed?|mit x11 licen[sc]e|expat licen[sc]e", "mit", r"opensource org licen[sc]es? mit"),
    "mit-0": ("mit", r"mit no attribution|mit 0 licen[sc]e", "mit 0", r"github com aws mit 0"),
    "x11": ("x11", r"x11 licen[sc]e|x consortium licen[sc]e", "x11", r"xfree86 org 3 3 6 copyright2"),
    "bsd": ("bsd", r"(?:new |modified |simplified |revised )?bsd (?:style )?licen[sc]ed?", r"bsd source code|bsd", r"opensource org licen[sc]es? bsd license"),
    "bsd-2-clause": ("bsd", r"(?:2|two) clause bsd|bsd 2 clause|simplified bsd licen[sc]e|freebsd licen[sc]e", "bsd 2 clause", r"opensource org licen[sc]es? bsd 2 clause"),
    "bsd-3-clause": ("bsd", r"(?:3|three) clause bsd|bsd 3 clause|(?:new|modified|revised) bsd licen[sc]e", "bsd 3 clause", r"opensource org licen[sc]es? bsd 3 clause"),
    "bsd-4-clause": ("bsd", r"(?:4|four) clause bsd|bsd 4 clause|original bsd licen[sc]e", "bsd 4 clause", r"directory fsf org wiki license bsd 4clause"),
    "0bsd": ("bsd", r"zero clause bsd|0 ?bsd licen[sc]e|bsd zero clause", "0bsd", r"landley net toybox license"),
    "isc": ("isc", r"isc licen[sc]ed?", "isc", r"opensource org licen[sc]es? isc"),
    "mpl": ("mozilla|mpl", r"mozilla public licen[sc]e|mpl", "mpl", r"mozilla org mpl"),
    "mpl-1.1": ("mozilla|mpl", rf"(?:mozilla public licen[sc]e|mpl){VERSION}1 1", "mpl 1 1", r"mozilla org mpl 1 1"),
    "mpl-2.0": ("mozilla|mpl", rf"(?:mozilla public licen[sc]e|mpl){VERSION}2(?: 0)?", "mpl 2 0", r"mozilla org (?:en us )?mpl 2 0"),
    "epl-1.0": ("eclipse|epl", rf"(?:eclipse public licen[sc]e|epl){VERSION}1(?: 0)?", "epl 1 0", r"eclipse org legal epl v10"),
    "epl-2.0": ("eclipse|epl", rf"(?:eclipse public licen[sc]e|epl)(?:{VERSION}2(?: 0)?)?", "epl 2 0", r"eclipse org legal epl (?:v20|2 0)"),
    "edl-1.0": ("eclipse", r"eclipse distribution licen[sc]e", "edl 1 0", r"eclipse org org documents edl"),
    "cddl-1.0": ("cddl|common development", r"cddl|common development and distribution licen[sc]e", "cddl 1 0", r"opensource org licen[sc]es? cddl"),
    "cpl-1.0": ("common public", r"common public licen[sc]e", "cpl 1 0", r"opensource org licen[sc]es? cpl1 0"),
    "ipl-1.0": ("ibm public", r"ibm public licen[sc]e", "ipl 1 0", r"opensource org licen[sc]es? ibmpl"),
    "eupl-1.2": ("eupl|european union public", r"eupl|european union public licen[sc]e", r"eupl 1 \d", r"joinup ec europa eu .{0,40}eupl"),
    "cc-by": ("cc by|creative commons|creativecommons", r"cc by|creative commons attribution(?: licen[sc]e)?", r"cc by \d 0", r"creativecommons org licenses by"),
    "cc-by-sa": ("cc by|creative commons|creativecommons", r"cc by sa|creative commons attribution share ?alike", r"cc by sa \d \d", r"creativecommons org licenses by sa"),
    "cc-by-nc": ("cc by|creative commons|creativecommons", r"cc by nc|creative commons attribution non ?commercial", r"cc by nc \d \d", r"creativecommons org licenses by nc"),
    "cc-by-nd": ("cc by|creative commons|creativecommons", r"cc by nd|creative commons attribution no ?deriv(?:ative)?s?", r"cc by nd \d \d", r"creativecommons org licenses by nd"),
    "cc-by-nc-sa": ("cc by|creative commons|creativecommons", r"cc by nc sa|creative commons attribution non ?commercial share ?alike", r"cc by nc sa \d \d", r"creativecommons org licenses by nc sa"),
    "cc-by-nc-nd": ("cc by|creative commons|creativecommons", r"cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?", r"cc by nc nd \d \d", r"creativecommons org licenses by nc nd"),
    "cc0-1.0": ("cc0|creativecommons|creative commons", r"cc0(?: 1 0)?|creative commons zero", "cc0 1 0", r"creativecommons org publicdomain zero"),
    "odbl-1.0": ("open database|odbl|opendatacommons", r"odbl|open database licen[sc]e", "odbl 1 0", r"opendatacommons org licenses odbl"),
    "odc-by-1.0": ("open data commons|opendatacommons", r"open data commons attribution licen[sc]e", "odc by 1 0", r"opendatacommons org licenses by"),
    "pddl-1.0": ("pddl|public domain dedication|opendatacommons", r"pddl|public domain dedication and licen[sc]e", "pddl 1 0", r"opendatacommons org licenses pddl"),
    "unlicense": ("unlicense", r"the unlicense|unlicense", "unlicense", r"unlicense org"),
    "wtfpl": ("wtfpl|what the fuck you want", r"wtfpl|do what the fuck you want to public licen[sc]e", "wtfpl", r"wtfpl net"),
    "zlib": ("zlib", r"zlib licen[sc]e|zlib libpng licen[sc]e", "zlib", r"zlib net zlib license"),
    "libpng": ("libpng", r"libpng licen[sc]e", r"libpng(?: 2 0)?", r"libpng org pub png src libpng license"),
    "bsl-1.0": ("boost", r"boost software licen[sc]e", "bsl 1 0", r"boost org license 1 0"),
    "busl-1.1": ("business source", r"business source licen[sc]e", "busl 1 1", r"mariadb com bsl11"),
    "sspl-1.0": ("server side public|sspl", r"sspl|server side public licen[sc]e", "sspl 1 0", r"mongodb com licensing server side public license"),
    "elastic-2.0": ("elastic", r"elastic licen[sc]e", "elastic 2 0", r"elastic co licensing elastic license"),
    "artistic-1.0": ("artistic", rf"artistic licen[sc]e{VERSION}1(?: 0)?", "artistic 1 0", r"opensource org licen[sc]es? artistic license 1 0"),
    "artistic-2.0": ("artistic", rf"artistic licen[sc]e(?:{VERSION}2(?: 0)?)?", "artistic 2 0", r"perlfoundation org artistic license 2 0"),
    "psf-2.0": ("python", r"python software foundation licen[sc]e|psf licen[sc]e|python licen[sc]e", "(?:psf|python) 2 0", r"docs python org .{0,12}license"),
    "php-3.01": ("php", r"php licen[sc]e", r"php 3 01?", r"php net license"),
    "ruby": ("ruby", r"ruby licen[sc]e|same terms as ruby", "ruby", r"ruby lang org en about license"),
    "openssl": ("openssl", r"openssl licen[sc]e", "openssl", r"openssl org source license"),
    "postgresql": ("postgresql", r"postgresql licen[sc]e", "postgresql", r"postgresql org about licence"),
    "ofl-1.1": ("open font|ofl", r"(?:sil )?open font licen[sc]e|sil ofl", "ofl 1 1", r"scripts sil org ofl"),
    "ncsa": ("ncsa|university of illinois", r"university of illinois(?: ncsa)? open source licen[sc]e|ncsa licen[sc]e", "ncsa", r"otm illinois edu uiuc openSource"),
    "ms-pl": ("microsoft", r"microsoft public licen[sc]e|ms pl", "ms pl", r"microsoft com opensource licenses"),
    "ms-rl": ("microsoft", r"microsoft reciprocal licen[sc]e|ms rl", "ms rl", r"opensource org licen[sc]es? ms rl"),
    "afl-3.0": ("academic free", r"academic free licen[sc]e", "afl 3 0", r"opensource org licen[sc]es? afl 3 0"),
    "osl-3.0": ("open software license", r"open software licen[sc]e", "osl 3 0", r"opensource org licen[sc]es? osl 3 0"),
    "upl-1.0": ("universal permissive", r"universal permissive licen[sc]e", "upl 1 0", r"oss oracle com licenses upl"),
    "mulan-2.0": ("mulan", r"mulan (?:psl|permissive software licen[sc]e)", "mulanpsl 2 0", r"license coscl org cn mulanpsl2"),
    "openrail": ("openrail|responsible ai", r"(?:creativeml |bigscience |bigcode )?open ?rail(?: m)?|responsible ai licen[sc]e", "openrail", r"licenses ai"),
    "llama": ("llama", r"llama \d(?: \d)? community licen[sc]e", r"llama \d", r"ai meta com llama license"),
    "public-domain": ("public domain", r"(?:in|into|to) the public domain|public domain work", "public domain", r"creativecommons org publicdomain mark"),
}

# Sentences of the licence texts themselves.
TEXTS = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("apache-2.0", "apache", r"you may not use this file except in compliance with the license you may obtain a copy of the license at .{0,12}apache"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "free software", r"this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("gpl-2.0", "free software", r"gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "free software", r"gnu general public license as published by the free software foundation either version 3"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("bsl-1.0", "boost", r"distributed under the boost software license version 1 0"),
    ("wtfpl", "what the fuck you want", r"you just do what the fuck you want to"),
    ("proprietary", "proprietary", r"proprietary and confidential|unauthori[sz]ed copying of this (?:file|software)"),
    ("all-rights-reserved", "all rights reserved", r"copyright (?:c )?\d{4} .{1,80}?all rights reserved"),
]


class Rule(NamedTuple):
    label: str
    priority: int
    confidence: float
    keywords: tuple[bytes, ...]
    pattern: bytes


def rules() -> list[Rule]:
    """All rules, those that decide an overlap first: texts, tags, addresses, grants, plain names."""
    found = [Rule(label, 5, 1.0, (key.encode(),), pattern.encode()) for label, key, pattern in TEXTS]
    for label, (keys, names, tag, address) in LICENCES.items():
        gate = tuple(k.encode() for k in keys.split("|"))
        grant = rf"(?:licen[sc]ed|released|distributed|available|published|provided|is) under (?:the )?(?:terms of )?(?:the )?(?:{names})"
        found += [Rule(label, 4, 1.0, (b"spdx",), f"spdx license identifier (?:{tag})".encode()),
                  Rule(label, 3, 0.95, gate + (b" org ",), address.encode()),
                  Rule(label, 2, 0.9, gate, grant.encode()),
                  Rule(label, 1, 0.6, gate, f"(?:{names})".encode())]
    return sorted(found, key=lambda r: -r.priority)
