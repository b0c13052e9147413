"""Signatures of licences, in order of priority: label, keyword, pattern.

Patterns run over words in lower case that are joined by one space, so "CC BY-SA
4.0" reads "cc by sa 4 0". A rule is tried only where its keyword occurs. Where
one detection lies inside another, the outer one stands; where two cover the same
words, the earlier rule does. Specific signatures therefore come first.
"""

_VERSION = r"(?: v(?:ersion)? ?| )"
#: What says that a short identifier follows. In a choice of several, each counts.
_SPDX = r"spdx license identifier |(?<=spdx license identifier [a-z0-9 ]{1,80} (?:or|and) )"
_NAMED = r"licen[cs]es? |licen[cs]ed under (?:the )?(?:terms of )?(?:the )?"
_LATER = r"(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer|greater)(?: version)?"

#: Licence families that come in versions: label, keyword, name, versions.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ["1 0", "3", "3 0"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ["2 1", "3", "3 0"]),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ["2", "2 0"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ["1 1", "1 2", "1 3"]),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ["1", "1 0", "2", "2 0", "3", "3 0"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1 0", "3", "3 0"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2", "2 0", "2 1", "3", "3 0"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "1 0", "2", "2 0", "3", "3 0"]),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", ["1 0", "1 1", "2", "2 0"]),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ["1 0", "1 1", "2 0"]),
    ("mpl", "mpl", r"mpl", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ["1 0", "2 0"]),
    ("eupl", "european", r"european union public licen[cs]e", ["1 0", "1 1", "1 2"]),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ["1 0", "1 1"]),
    ("cpl", "common public", r"common public licen[cs]e", ["1 0"]),
    ("artistic", "artistic", r"artistic licen[cs]e", ["1 0", "2 0"]),
    ("osl", "open software", r"open software licen[cs]e", ["1 0", "1 1", "2 0", "2 1", "3 0"]),
    ("afl", "academic free", r"academic free licen[cs]e", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ["1 0", "1 1"]),
    ("boost", "boost", r"boost software licen[cs]e", ["1 0"]),
    ("zpl", "zope", r"zope public licen[cs]e", ["1 1", "2 0", "2 1"]),
    ("php", "php", r"php licen[cs]e", ["3 0", "3 01"]),
    ("cecill", "cecill", r"cecill", ["1 0", "1 1", "2 0", "2 1"]),
    ("odbl", "open database", r"open database licen[cs]e", ["1 0"]),
]

#: Creative Commons: label, the terms after "attribution" and after "by".
COMMONS = [
    ("cc-by-nc-nd", r"non ?commercial no ?deriv(?:ative)?s?", "nc nd"),
    ("cc-by-nc-sa", r"non ?commercial share ?alike", "nc sa"),
    ("cc-by-nc", r"non ?commercial", "nc"),
    ("cc-by-nd", r"no ?deriv(?:ative)?s?", "nd"),
    ("cc-by-sa", r"share ?alike", "sa"),
    ("cc-by", "", ""),
]
COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

#: Names and sentences without versions: label, keyword, pattern.
SENTENCES = [
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms(?: with or without modification)?"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("zlib", "implied warranty", r"this software is provided as is without any express or implied warranty"),
    ("unlicense", "public domain", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", r"do what the f\S* you want to public licen[cs]e"),
    ("boost", "boost", r"distributed under the boost software licen[cs]e"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify it"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"zero clause bsd licen[cs]e|0bsd"),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]e"),
    ("mit-0", "mit no", r"mit no attribution(?: licen[cs]e)?"),
    ("mit", "licen", r"(?:mit|expat) (?:style )?licen[cs]e|licensed under (?:the )?mit"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[cs]e"),
    ("python", "python", r"python software foundation licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons", r"creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|in|to) ?(?:to )?the public domain"),
    ("proprietary", "all rights", r"all rights reserved"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
]

#: Names with the version joined on, and other short forms: label, keyword, pattern.
SHORT_FORMS = [
    ("agpl-1.0", "agplv1", r"agplv1(?: 0)?"), ("agpl-3", "agplv3", r"(?:gnu )?agplv3"), ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3 0"),
    ("agpl-3", "agpl3", r"(?:gnu )?agpl3"),
    ("lgpl-2", "lgplv2", r"(?:gnu )?lgplv2"), ("lgpl-2.0", "lgplv2", r"(?:gnu )?lgplv2 0"), ("lgpl-2.1", "lgplv2", r"(?:gnu )?lgplv2 1"),
    ("lgpl-3", "lgplv3", r"(?:gnu )?lgplv3"), ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3 0"),
    ("lgpl-2", "lgpl2", r"(?:gnu )?lgpl2"), ("lgpl-2.1", "lgpl2", r"(?:gnu )?lgpl2 1"), ("lgpl-3", "lgpl3", r"(?:gnu )?lgpl3"),
    ("gpl-1", "gplv1", r"(?:gnu )?gplv1"), ("gpl-2", "gplv2", r"(?:gnu )?gplv2"), ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2 0"),
    ("gpl-3", "gplv3", r"(?:gnu )?gplv3"), ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3 0"),
    ("gpl-2", "gpl2", r"(?:gnu )?gpl2"), ("gpl-3", "gpl3", r"(?:gnu )?gpl3"),
    ("gfdl-1.2", "gfdlv1", r"(?:gnu )?gfdlv1 2"), ("gfdl-1.3", "gfdlv1", r"(?:gnu )?gfdlv1 3"), ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("apache-2.0", "apache2", r"apache2(?: 0)?(?: licen[cs]ed?)?"), ("apache-2.0", "apachev2", r"apachev2(?: 0)?"),
    ("apache-2.0", "asl 2", r"asl 2 0"), ("apache-2.0", "alv2", r"alv2"), ("apache-2.0", "apache 2", r"apache 2(?: 0)? licen[cs]ed?"),
    ("mpl-1.1", "mplv1", r"mplv1 1"), ("mpl-2.0", "mplv2", r"mplv2(?: 0)?"), ("mpl-2.0", "mpl2", r"mpl2(?: 0)?"),
    ("epl-1.0", "eplv1", r"eplv1(?: 0)?"), ("epl-2.0", "eplv2", r"eplv2(?: 0)?"), ("eupl-1.1", "euplv1", r"euplv1 1"), ("eupl-1.2", "euplv1", r"euplv1 2"),
    ("cddl-1.0", "cddlv1", r"cddlv1(?: 0)?"), ("ofl-1.1", "oflv1", r"oflv1 1"), ("odbl-1.0", "odblv1", r"odblv1(?: 0)?"),
    ("bsd-2-clause", "bsd2", r"bsd2(?: licen[cs]e)?"), ("bsd-3-clause", "bsd3", r"bsd3(?: licen[cs]e)?"),
    ("mit", "mit licensed", r"mit licensed"), ("apache", "apache licensed", r"apache licensed"), ("bsd", "bsd licensed", r"bsd licensed"),
    ("gpl", "gpled", r"gpled"), ("mit", "mit", r"licen[cs]e mit(?! licen[cs]e)"), ("isc", "isc", r"licen[cs]e isc(?! licen[cs]e)"),
]

#: Families whose names may be followed by "or later": label, keyword, name, versions.
LATER = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ["3", "3 0"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["3", "3 0"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ["2 1", "3", "3 0"]),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ["2", "2 0"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2", "2 0", "2 1", "3", "3 0"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ["1 1", "1 2", "1 3"]),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", ["1 1", "1 2", "1 3"]),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ["1", "1 0", "2", "2 0", "3", "3 0"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "1 0", "2", "2 0", "3", "3 0"]),
]

#: Sentences of standard notices and licence texts: label, keyword, pattern.
NOTICES = [
    ("apache-2.0", "apache license", r"licen[cs]ed under the apache license version 2 0(?: the license)?"),
    ("apache-2.0", "apache org", r"(?:https? )?(?:www )?apache org licenses license 2 0(?: txt| html)?"),
    ("apache", "contributor license", r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("apache", "in compliance", r"you may not use this file except in compliance with the license"),
    ("mit", "substantial portions", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "opensource org", r"(?:https? )?(?:www )?opensource org licenses? mit(?: license)?(?: php| html)?"),
    ("bsd", "retain the above", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "reproduce the above", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of .{1,120}? may be used to endorse or promote products derived from this software"),
    ("bsd-2-clause", "opensource org", r"(?:https? )?(?:www )?opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", r"(?:https? )?(?:www )?opensource org licenses? bsd 3 clause"),
    ("bsd", "bsd style", r"governed by a bsd style license(?: that can be found in the license file)?"),
    ("isc", "with or without fee", r"for any purpose with or without fee is hereby granted"),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such"),
    ("gpl", "free software foundation", r"under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "free software foundation", r"under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation"),
    ("agpl", "free software foundation", r"under the terms of the gnu affero general public license as published by the free software foundation"),
    ("gpl-2-or-later", "general public", r"gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-3-or-later", "general public", r"gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl-2.1-or-later", "lesser", r"gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"),
    ("lgpl-3-or-later", "lesser", r"gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3-or-later", "affero", r"gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gfdl", "invariant sections", r"with no invariant sections no front cover texts and no back cover texts"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla org", r"(?:https? )?(?:www )?mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla public", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-1.0", "eclipse", r"made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", "eclipse", r"made available under the terms of the eclipse public license (?:v )?2 0"),
    ("epl-1.0", "eclipse org", r"(?:https? )?(?:www )?eclipse org legal epl v10(?: html)?"),
    ("epl-2.0", "eclipse org", r"(?:https? )?(?:www )?eclipse org legal epl (?:2 0|v20)(?: html)?"),
    ("cddl", "common development", r"subject to the terms of the common development and distribution license"),
    ("boost-1.0", "boost org", r"(?:https? )?(?:www )?boost org license 1 0 txt"),
    ("ofl-1.1", "font software", r"this font software is licensed under the sil open font license version 1 1"),
    ("artistic", "same terms as perl", r"under the same terms as perl(?: itself)?"),
    ("unlicense", "unlicense org", r"(?:https? )?(?:www )?unlicense org"),
    ("cc0", "creativecommons", r"(?:https? )?(?:www )?creativecommons org publicdomain zero 1 0"),
    ("cc0", "waived all", r"has waived all copyright and related or neighboring rights"),
    ("public-domain", "creativecommons", r"(?:https? )?(?:www )?creativecommons org publicdomain mark 1 0"),
    ("public-domain", "public domain", r"this (?:work|file|software|code|text|program) is in the public domain"),
    ("gpl", "gnu org", r"(?:https? )?(?:www )?gnu org (?:licenses gpl|copyleft gpl)(?: html| txt)?"),
    ("lgpl", "gnu org", r"(?:https? )?(?:www )?gnu org (?:licenses lgpl|copyleft lesser)(?: html| txt)?"),
    ("agpl", "gnu org", r"(?:https? )?(?:www )?gnu org licenses agpl(?: html| txt)?"),
    ("beerware", "beer ware", r"the beer ware license"),
    ("json", "not evil", r"the software shall be used for good not evil"),
    ("busl-1.1", "business source", r"business source license(?: 1 1)?"),
    ("sspl-1.0", "server side", r"server side public license(?: v(?:ersion)? ?1)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: v?2(?: 0)?)?"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: v(?:ersion)? ?1 0)?"),
    ("sleepycat", "sleepycat", r"sleepycat license"), ("vim", "vim", r"vim license"), ("ruby", "ruby", r"ruby license"),
    ("qpl-1.0", "q public", r"q public license(?: v(?:ersion)? ?1 0)?"),
    ("lppl", "latex project", r"latex project public license"),
    ("ogl-uk", "open government", r"open government licen[cs]e"),
    ("proprietary", "without permission", r"may not be (?:reproduced|copied|distributed) without (?:prior |written |prior written )?permission"),
]

#: Short identifiers, as they stand behind "SPDX-License-Identifier" or "License:"; longer ones first.
IDENTIFIERS = [
    ("cc-by-nc-nd-1.0", "cc by nc nd 1 0"), ("cc-by-nc-nd-2.0", "cc by nc nd 2 0"),
    ("cc-by-nc-nd-2.5", "cc by nc nd 2 5"), ("cc-by-nc-nd-3.0", "cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "cc by nc nd 4 0"), ("cc-by-nc-sa-1.0", "cc by nc sa 1 0"),
    ("cc-by-nc-sa-2.0", "cc by nc sa 2 0"), ("cc-by-nc-sa-2.5", "cc by nc sa 2 5"),
    ("cc-by-nc-sa-3.0", "cc by nc sa 3 0"), ("cc-by-nc-sa-4.0", "cc by nc sa 4 0"),
    ("polyform-small-business-1.0.0", "polyform small business 1 0 0"), ("cc-by-nc-1.0", "cc by nc 1 0"),
    ("cc-by-nc-2.0", "cc by nc 2 0"), ("cc-by-nc-2.5", "cc by nc 2 5"), ("cc-by-nc-3.0", "cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0"), ("cc-by-nd-1.0", "cc by nd 1 0"), ("cc-by-nd-2.0", "cc by nd 2 0"),
    ("cc-by-nd-2.5", "cc by nd 2 5"), ("cc-by-nd-3.0", "cc by nd 3 0"), ("cc-by-nd-4.0", "cc by nd 4 0"),
    ("cc-by-sa-1.0", "cc by sa 1 0"), ("cc-by-sa-2.0", "cc by sa 2 0"), ("cc-by-sa-2.5", "cc by sa 2 5"),
    ("cc-by-sa-3.0", "cc by sa 3 0"), ("cc-by-sa-4.0", "cc by sa 4 0"), ("cern-ohl-p-2.0", "cern ohl p 2 0"),
    ("cern-ohl-s-2.0", "cern ohl s 2 0"), ("cern-ohl-w-2.0", "cern ohl w 2 0"),
    ("polyform-noncommercial-1.0.0", "polyform noncommercial 1 0 0"), ("artistic-1.0-perl", "artistic 1 0 perl"),
    ("blueoak-1.0.0", "blueoak 1 0 0"), ("bsd-2-clause-patent", "bsd 2 clause patent"),
    ("bsd-2-clause-views", "bsd 2 clause views"), ("bsd-3-clause-clear", "bsd 3 clause clear"),
    ("bsd-3-clause-lbnl", "bsd 3 clause lbnl"), ("bsd-4-clause-uc", "bsd 4 clause uc"),
    ("bzip2-1.0.6", "bzip2 1 0 6"), ("cc-by-1.0", "cc by 1 0"), ("cc-by-2.0", "cc by 2 0"),
    ("cc-by-2.5", "cc by 2 5"), ("cc-by-3.0", "cc by 3 0"), ("cc-by-4.0", "cc by 4 0"),
    ("cdla-permissive-1.0", "cdla permissive 1 0"), ("cdla-permissive-2.0", "cdla permissive 2 0"),
    ("cdla-sharing-1.0", "cdla sharing 1 0"), ("cua-opl-1.0", "cua opl 1 0"), ("liliq-p-1.1", "liliq p 1 1"),
    ("liliq-r-1.1", "liliq r 1 1"), ("liliq-rplus-1.1", "liliq rplus 1 1"), ("odc-by-1.0", "odc by 1 0"),
    ("ogl-uk-1.0", "ogl uk 1 0"), ("ogl-uk-2.0", "ogl uk 2 0"), ("ogl-uk-3.0", "ogl uk 3 0"),
    ("parity-7.0.0", "parity 7 0 0"), ("afl-1.1", "afl 1 1"), ("afl-1.2", "afl 1 2"), ("afl-2.0", "afl 2 0"),
    ("afl-2.1", "afl 2 1"), ("afl-3.0", "afl 3 0"), ("agpl-1.0", "agpl 1 0"), ("agpl-3.0", "agpl 3 0"),
    ("apache-1.0", "apache 1 0"), ("apache-1.1", "apache 1 1"), ("apache-2.0", "apache 2 0"), ("apl-1.0", "apl 1 0"),
    ("apsl-1.0", "apsl 1 0"), ("apsl-1.1", "apsl 1 1"), ("apsl-1.2", "apsl 1 2"), ("apsl-2.0", "apsl 2 0"),
    ("artistic-1.0", "artistic 1 0"), ("artistic-2.0", "artistic 2 0"), ("boost-1.0", "bsl 1 0"),
    ("bsd-1-clause", "bsd 1 clause"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd 4 clause"), ("bsd-source-code", "bsd source code"), ("busl-1.1", "busl 1 1"),
    ("cal-1.0", "cal 1 0"), ("catosl-1.1", "catosl 1 1"), ("cc0", "cc0 1 0"), ("cddl-1.0", "cddl 1 0"),
    ("cddl-1.1", "cddl 1 1"), ("cecill-1.0", "cecill 1 0"), ("cecill-1.1", "cecill 1 1"),
    ("cecill-2.0", "cecill 2 0"), ("cecill-2.1", "cecill 2 1"), ("cpal-1.0", "cpal 1 0"), ("cpl-1.0", "cpl 1 0"),
    ("ecl-1.0", "ecl 1 0"), ("ecl-2.0", "ecl 2 0"), ("efl-1.0", "efl 1 0"), ("efl-2.0", "efl 2 0"),
    ("elastic-2.0", "elastic 2 0"), ("epl-1.0", "epl 1 0"), ("epl-2.0", "epl 2 0"), ("eupl-1.0", "eupl 1 0"),
    ("eupl-1.1", "eupl 1 1"), ("eupl-1.2", "eupl 1 2"), ("frameworx-1.0", "frameworx 1 0"), ("gfdl-1.1", "gfdl 1 1"),
    ("gfdl-1.2", "gfdl 1 2"), ("gfdl-1.3", "gfdl 1 3"), ("gpl-1.0", "gpl 1 0"), ("gpl-2.0", "gpl 2 0"),
    ("gpl-3.0", "gpl 3 0"), ("ipl-1.0", "ipl 1 0"), ("lgpl-2.0", "lgpl 2 0"), ("lgpl-2.1", "lgpl 2 1"),
    ("lgpl-3.0", "lgpl 3 0"), ("libpng-2.0", "libpng 2 0"), ("lpl-1.0", "lpl 1 0"), ("lpl-1.02", "lpl 1 02"),
    ("lppl-1.0", "lppl 1 0"), ("lppl-1.1", "lppl 1 1"), ("lppl-1.2", "lppl 1 2"), ("lppl-1.3a", "lppl 1 3a"),
    ("lppl-1.3c", "lppl 1 3c"), ("mit-modern-variant", "mit modern variant"), ("mpl-1.0", "mpl 1 0"),
    ("mpl-1.1", "mpl 1 1"), ("mpl-2.0", "mpl 2 0"), ("mulanpsl-1.0", "mulanpsl 1 0"),
    ("mulanpsl-2.0", "mulanpsl 2 0"), ("nasa-1.3", "nasa 1 3"), ("npl-1.0", "npl 1 0"), ("npl-1.1", "npl 1 1"),
    ("nposl-3.0", "nposl 3 0"), ("oclc-2.0", "oclc 2 0"), ("odbl-1.0", "odbl 1 0"), ("ofl-1.0", "ofl 1 0"),
    ("ofl-1.1", "ofl 1 1"), ("oldap-2.8", "oldap 2 8"), ("osl-1.0", "osl 1 0"), ("osl-1.1", "osl 1 1"),
    ("osl-2.0", "osl 2 0"), ("osl-2.1", "osl 2 1"), ("osl-3.0", "osl 3 0"), ("pddl-1.0", "pddl 1 0"),
    ("php-3.0", "php 3 0"), ("php-3.01", "php 3 01"), ("psf-2.0", "psf 2 0"), ("python-2.0", "python 2 0"),
    ("qpl-1.0", "qpl 1 0"), ("rpl-1.1", "rpl 1 1"), ("rpl-1.5", "rpl 1 5"), ("rpsl-1.0", "rpsl 1 0"),
    ("simpl-2.0", "simpl 2 0"), ("spl-1.0", "spl 1 0"), ("sspl-1.0", "sspl 1 0"), ("ucl-1.0", "ucl 1 0"),
    ("unicode-3.0", "unicode 3 0"), ("unicode-dfs-2016", "unicode dfs 2016"), ("upl-1.0", "upl 1 0"),
    ("vsl-1.0", "vsl 1 0"), ("watcom-1.0", "watcom 1 0"), ("zpl-1.1", "zpl 1 1"), ("zpl-2.0", "zpl 2 0"),
    ("zpl-2.1", "zpl 2 1"), ("cecill-b", "cecill b"), ("cecill-c", "cecill c"), ("cnri-python", "cnri python"),
    ("mit-0", "mit 0"), ("mit-cmu", "mit cmu"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"),
    ("zlib-acknowledgement", "zlib acknowledgement"), ("0bsd", "0bsd"), ("aal", "aal"), ("beerware", "beerware"),
    ("clartistic", "clartistic"), ("curl", "curl"), ("entessa", "entessa"), ("eudatagrid", "eudatagrid"),
    ("fair", "fair"), ("ftl", "ftl"), ("hpnd", "hpnd"), ("icu", "icu"), ("ijg", "ijg"),
    ("imagemagick", "imagemagick"), ("intel", "intel"), ("ipa", "ipa"), ("isc", "isc"), ("json", "json"),
    ("lgpllr", "lgpllr"), ("libpng", "libpng"), ("libtiff", "libtiff"), ("miros", "miros"), ("mit", "mit"),
    ("motosoto", "motosoto"), ("multics", "multics"), ("naumen", "naumen"), ("ncsa", "ncsa"), ("ngpl", "ngpl"),
    ("nokia", "nokia"), ("ntp", "ntp"), ("ogtsl", "ogtsl"), ("openssl", "openssl"), ("postgresql", "postgresql"),
    ("rscpl", "rscpl"), ("ruby", "ruby"), ("sendmail", "sendmail"), ("sissl", "sissl"), ("sleepycat", "sleepycat"),
    ("tcl", "tcl"), ("unlicense", "unlicense"), ("vim", "vim"), ("w3c", "w3c"), ("wtfpl", "wtfpl"), ("x11", "x11"),
    ("xnet", "xnet"), ("zlib", "zlib"),
]

#: One of these occurs wherever a rule can match.
GATE = [
    "licen", "gpl", "mpl", "cecill", "cc by", "cc0", "creative commons", "permission", "redistribution",
    "public domain", "advertising", "implied warranty", "free software", "bsd", "mit no", "proprietary", "all rights",
    "gfdl", "apache", "asl 2", "alv2", "eplv", "euplv", "cddlv", "oflv", "odblv", "endorse or promote", "with or without fee",
    "altered source", "invariant sections", "mozilla org", "eclipse org", "same terms as perl", "creativecommons",
    "waived all", "not evil", "gnu org",
]


def rules() -> list[tuple[str, str, str]]:
    """All signatures in order of priority: sentences of notices, short identifiers,
    "or later" forms, each family's versions, then its bare name."""
    found = list(NOTICES)
    for label, short in IDENTIFIERS:
        later = label.startswith(("gpl", "lgpl", "agpl", "gfdl"))
        # Without a number an identifier may be any word.
        named = f"(?:{_SPDX}|{_NAMED})" if any(c.isdigit() for c in short) else f"(?:{_SPDX})"
        if later:
            found.append((f"{label}-or-later", f" {short} or later ", f"{named}{short} or later"))
        found.append((label, f" {short} ", f"{named}{short}{'(?: only)?' * later}"))
    for label, keyword, name, versions in LATER:
        for version in versions:
            found.append((f"{label}-{version.replace(' ', '.')}-or-later", keyword, f"{name}(?:{_VERSION}|v){version}{_LATER}"))
    for label, keyword, name, versions in FAMILIES:
        for version in sorted(versions, key=len, reverse=True):
            found.append((f"{label}-{version.replace(' ', '.')}", keyword, f"{name}{_VERSION}{version}"))
    found += SHORT_FORMS
    for label, long, short in COMMONS:
        terms = f"(?: {long})" if long else ""
        for version in COMMONS_VERSIONS:
            name = f"{label}-{version.replace(' ', '.')}"
            found.append((name, "creative commons", f"creative commons attribution{terms}(?: international)?(?: licen[cs]e)? {version}"))
            found.append((name, "cc by", " ".join(x for x in ("cc by", short, version) if x)))
        found.append((label, "creative commons", f"creative commons attribution{terms}"))
        found.append((label, "cc by", f"cc by {short}".strip()))
    found += [(label, keyword, name) for label, keyword, name, _ in FAMILIES]
    return found + SENTENCES
