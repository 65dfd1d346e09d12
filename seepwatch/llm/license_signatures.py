"""Regex signatures for license detection.

Patterns match normalized text (lowercase words joined by single spaces), so punctuation, comment
markers and line breaks are ignored: `Apache-2.0` becomes `apache 2 0`. Labels are lowercase SPDX
identifiers without a trailing `.0`, or the license family name if no version is specified. Each
row contains the label, a keyword that appears as a whole word in every match, and the pattern.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A license detection rule. When matches overlap, the higher `priority` (0 to 1) wins."""

    label: str
    keyword: str
    pattern: str
    priority: float


_VERSION_PREFIX = "(?:version |ver |v |v)?"
_LICENSE = "licen[cs]e"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = (
    f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later(?: version)?"
)
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_OPTIONAL_ZERO = "(?: 0)?"


def _word_gap(max_words: int) -> str:
    return f"(?:[^ ]+ ){{0,{max_words}}}?"


_BSD = "redistribution and use in source and binary forms with or without modification"
_BSD_2 = f"{_BSD} {_word_gap(50)}redistributions in binary form must reproduce"
_BSD_3 = f"{_BSD_2} {_word_gap(70)}to endorse or promote products"
_MIT = "permission is hereby granted free of charge to any person obtaining a copy of"
_ISC = (
    "permission to use copy modify and(?: or)? distribute this software for any purpose"
)

# Excerpts from license texts and their required notices.
_LICENSE_TEXTS = (
    (
        "0bsd",
        "granted",
        f"{_ISC} with or without fee is hereby granted the software is provided",
    ),
    (
        "afl-3",
        "academic",
        f"licensed under the academic free {_LICENSE} {_VERSION_PREFIX}3 0",
    ),
    (
        "agpl-3",
        "interacting",
        "prominently offer all users interacting with it remotely",
    ),
    (
        "apache-1.1",
        "apache",
        "the names apache and apache software foundation must not be used",
    ),
    (
        "apache-2",
        "apache",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("artistic-1", "semblance", "maintains some semblance of artistic control"),
    ("artistic-2", "artistic", "the copyright holder maintains some artistic control"),
    ("artistic-1-perl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("bsd-2-clause", "redistribution", _BSD_2),
    (
        "bsd-2-clause-views",
        "views",
        f"{_BSD_2} {_word_gap(160)}the views and conclusions contained",
    ),
    # These two patterns end at the same word, so the more specific one comes first.
    (
        "bsd-4-clause",
        "advertising",
        f"{_BSD_2} {_word_gap(40)}all advertising {_word_gap(70)}products",
    ),
    ("bsd-3-clause", "endorse", _BSD_3),
    (
        "bsd-3-clause-clear",
        "patent",
        f"{_BSD_3} {_word_gap(25)}licenses to any party s patent rights",
    ),
    (
        "bsl-1",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "busl-1.1",
        "production",
        "redistribute and make non production use of the licensed work",
    ),
    (
        "cc0-1",
        "waived",
        f"under law {_word_gap(20)}waived all copyright and related or neighbou?ring",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2",
        "hosted",
        "provide the software to third parties as a hosted or managed service",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    (
        "fsfap",
        "royalty",
        "without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy distribute and modify it",
    ),
    ("fsfullr", "unlimited", "gives unlimited permission to copy and or distribute it"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gpl-2",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "copyleft",
        f"gnu general {_PUBLIC_LICENSE} is a free copyleft {_LICENSE} for software",
    ),
    ("hpnd", "supporting", "this permission notice appear in supporting documentation"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("isc", "granted", f"{_ISC} with or without fee is hereby granted provided that"),
    (
        "json",
        "evil",
        f"(?:{_MIT} {_word_gap(90)})?the software shall be used for good not evil",
    ),
    (
        "latex2e",
        "verbatim",
        "permission is granted to make and distribute verbatim copies of this",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("lppl", "latex", f"under the conditions of the latex project {_PUBLIC_LICENSE}"),
    ("mit", "obtaining", f"{_MIT} this software and associated documentation files"),
    (
        "mit-0",
        "furnished",
        f"{_MIT} {_word_gap(55)}is furnished to do so the software is provided",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"contents of this file are subject to the mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2",
        "mozilla",
        f"source code form is subject to the terms of the mozilla {_PUBLIC_LICENSE}",
    ),
    (
        "ncsa",
        "deal",
        f"{_MIT} {_word_gap(10)}to deal with the software without restriction",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "openssl",
        "openssl",
        "includes software developed by the openssl project for use in",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "prohibited",
        "copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work) may be reproduced",
    ),
    (
        "psf-2",
        "python",
        f"this {_LICENSE} agreement is between the python software foundation",
    ),
    (
        "sleepycat",
        "accompanied",
        "redistributions in any form must be accompanied by information",
    ),
    (
        "sspl-1",
        "service",
        "you must make the service source code available via network download",
    ),
    ("unicode", "unicode", f"{_MIT} the unicode data files"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("upl-1", "lrgrwrks", "software and or hardware listed in the lrgrwrks txt file"),
    (
        "us-government",
        "government",
        "work of the (?:u s|united states)(?: federal)? government",
    ),
    (
        "w3c",
        "licensee",
        "you the licensee agree that you have read understood and will comply",
    ),
    ("wtfpl", "want", "you just do what the (?:fuck|f ck) you want to"),
    (
        "x11",
        "consortium",
        f"(?:{_MIT} {_word_gap(180)})?the name of the x consortium shall not be used",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs where licenses are published.
_CC_SITE = "creativecommons org licenses"
_GNU_SITE = "gnu org licenses(?: old licenses)?"
_URLS = (
    ("agpl-3", "gnu", f"{_GNU_SITE} agpl(?: 3 0)?"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", f"{_GNU_SITE} fdl"),
    ("gpl-2", "gnu", f"{_GNU_SITE} gpl 2 0"),
    ("gpl-3", "gnu", f"{_GNU_SITE} gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl-2.1", "gnu", f"{_GNU_SITE} lgpl 2 1"),
    ("lgpl-3", "gnu", f"{_GNU_SITE} lgpl 3 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# License names and abbreviations with a version or variant.
_GPL = f"gnu general {_PUBLIC_LICENSE} {_FSF}"
_LGPL = f"(?:lesser|library) general {_PUBLIC_LICENSE} {_FSF}"
_AGPL = f"affero general {_PUBLIC_LICENSE} {_FSF}"
_GFDL = f"free documentation {_LICENSE}"
_CDDL = f"common development and distribution {_LICENSE}"
_VERSIONS = (
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    (
        "afl-3",
        "academic",
        f"academic free {_LICENSE} {_VERSION_PREFIX}3{_OPTIONAL_ZERO}",
    ),
    ("afl-3", "afl", f"afl {_VERSION_PREFIX}3 0"),
    ("agpl-1", "affero", f"{_AGPL}{_VERSION_PREFIX}1{_OPTIONAL_ZERO}"),
    ("agpl-3", "affero", f"{_AGPL}{_VERSION_PREFIX}3{_OPTIONAL_ZERO}"),
    ("agpl-3", "agpl", f"agpl {_VERSION_PREFIX}3{_OPTIONAL_ZERO}"),
    ("agpl-3", "agplv3", "agplv3"),
    (
        "agpl-3-or-later",
        "affero",
        f"{_AGPL}{_VERSION_PREFIX}3{_OPTIONAL_ZERO}{_OR_LATER}",
    ),
    ("agpl-3-or-later", "agpl", f"agpl {_VERSION_PREFIX}3{_OPTIONAL_ZERO}{_OR_LATER}"),
    ("apache-1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2{_OPTIONAL_ZERO}",
    ),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2{_OPTIONAL_ZERO} {_LICENSE}d?"),
    (
        "apache-2",
        "apache",
        f"(?:{_LICENSE}|identifier|licen[cs]ed under) apache {_VERSION_PREFIX}2{_OPTIONAL_ZERO}",
    ),
    (
        "apsl-2",
        "apple",
        f"apple public source {_LICENSE} {_VERSION_PREFIX}2{_OPTIONAL_ZERO}",
    ),
    ("artistic-1", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    ("bsd-2-clause-patent", "patent", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "clear", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("bsl-1", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by", "attribution", _CC),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}"),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1", "zero", "creative commons zero|cc zero"),
    ("cddl-1", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1", "development", f"{_CDDL} {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1.1", "development", f"{_CDDL} {_VERSION_PREFIX}1 1"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cern-ohl-p-2", "cern", "cern ohl p"),
    ("cern-ohl-s-2", "cern", "cern ohl s"),
    ("cern-ohl-w-2", "cern", "cern ohl w"),
    (
        "ecl-2",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2{_OPTIONAL_ZERO}",
    ),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2{_OPTIONAL_ZERO}"),
    (
        "epl-1",
        "eclipse",
        f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}1{_OPTIONAL_ZERO}",
    ),
    ("epl-1", "epl", f"epl {_VERSION_PREFIX}1 0"),
    (
        "epl-2",
        "eclipse",
        f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}2{_OPTIONAL_ZERO}",
    ),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.2", "european", f"european union {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.1", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION_PREFIX}1 3"),
    ("gpl-1", "gnu", f"{_GPL}{_VERSION_PREFIX}1{_OPTIONAL_ZERO}"),
    ("gpl-2", "gnu", f"{_GPL}{_VERSION_PREFIX}2{_OPTIONAL_ZERO}"),
    ("gpl-2", "gnu", f"version 2 of the gnu general {_PUBLIC_LICENSE}"),
    ("gpl-2", "gpl", f"gpl {_VERSION_PREFIX}2{_OPTIONAL_ZERO}"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl-2-or-later", "gnu", f"{_GPL}{_VERSION_PREFIX}2{_OPTIONAL_ZERO}{_OR_LATER}"),
    ("gpl-2-or-later", "later", f"gpl ?{_VERSION_PREFIX}2{_OPTIONAL_ZERO}{_OR_LATER}"),
    ("gpl-3", "gnu", f"{_GPL}{_VERSION_PREFIX}3{_OPTIONAL_ZERO}"),
    ("gpl-3", "gnu", f"version 3 of the gnu general {_PUBLIC_LICENSE}"),
    ("gpl-3", "gpl", f"gpl {_VERSION_PREFIX}3{_OPTIONAL_ZERO}"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gpl-3-or-later", "gnu", f"{_GPL}{_VERSION_PREFIX}3{_OPTIONAL_ZERO}{_OR_LATER}"),
    ("gpl-3-or-later", "later", f"gpl ?{_VERSION_PREFIX}3{_OPTIONAL_ZERO}{_OR_LATER}"),
    ("lgpl-2", "general", f"{_LGPL}{_VERSION_PREFIX}2{_OPTIONAL_ZERO}"),
    ("lgpl-2", "lgpl", f"lgpl {_VERSION_PREFIX}2{_OPTIONAL_ZERO}"),
    ("lgpl-2.1", "general", f"{_LGPL}{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.1-or-later",
        "later",
        f"(?:{_LGPL}|lgpl ?){_VERSION_PREFIX}2 1{_OR_LATER}",
    ),
    ("lgpl-3", "general", f"{_LGPL}{_VERSION_PREFIX}3{_OPTIONAL_ZERO}"),
    ("lgpl-3", "lgpl", f"lgpl {_VERSION_PREFIX}3{_OPTIONAL_ZERO}"),
    ("lgpl-3", "lgplv3", "lgplv3"),
    (
        "lgpl-3-or-later",
        "later",
        f"(?:{_LGPL}|lgpl ?){_VERSION_PREFIX}3{_OPTIONAL_ZERO}{_OR_LATER}",
    ),
    ("lppl-1.3", "lppl", f"lppl {_VERSION_PREFIX}1 3[abc]?"),
    ("mit", "mit", f"(?:{_LICENSE}|identifier|licen[cs]ed under) mit"),
    ("mit", "mit", f"under (?:the terms of )?the mit {_LICENSE}"),
    ("mit-0", "mit", f"mit no attribution|(?:{_LICENSE}|identifier) mit 0"),
    ("mpl-1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    (
        "mpl-2",
        "mozilla",
        f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2{_OPTIONAL_ZERO}",
    ),
    ("mpl-2", "mpl", f"mpl {_VERSION_PREFIX}2{_OPTIONAL_ZERO}"),
    (
        "mulanpsl-2",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    (
        "ogl-uk-3",
        "government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3{_OPTIONAL_ZERO}",
    ),
    ("osl-2.1", "software", f"open software {_LICENSE} {_VERSION_PREFIX}2 1"),
    (
        "osl-3",
        "software",
        f"open software {_LICENSE} {_VERSION_PREFIX}3{_OPTIONAL_ZERO}",
    ),
    ("osl-3", "osl", f"osl {_VERSION_PREFIX}3 0"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("zpl-2.1", "zope", f"zope {_PUBLIC_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
)

# Unversioned license names, in English and several other languages.
_NAMES = (
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"affero (?:general {_PUBLIC_LICENSE}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache", "apache", "apache lizenz|(?:licence|licencia|licenza|licença) apache"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(?:under|terms of) the (?:perl )?artistic {_LICENSE}"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("cc", "commons", f"creative commons (?:{_LICENSE}|lizenz)"),
    ("cc", "commons", "(?:licence|licencia|licenza|licença)(?: de)? creative commons"),
    ("cddl", "development", _CDDL),
    ("cecill", "cecill", "cecill"),
    ("cern-ohl", "cern", f"cern open hardware {_LICENSE}"),
    ("commons-clause", "clause", "commons clause"),
    ("cpal-1", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1", "common", f"common {_PUBLIC_LICENSE}"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("edl-1", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang {_PUBLIC_LICENSE}"),
    ("etalab-2", "ouverte", "licence ouverte"),
    ("eupl", "european", f"european union {_PUBLIC_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "documentation", f"gnu {_GFDL}"),
    ("gpl", "gnu", f"gnu (?:(?:general )?{_PUBLIC_LICENSE}|gpl)"),
    ("gpl", "gpl", f"under the gpl|gpl {_LICENSE}d?"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general(?: de)? gnu",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("ipl-1", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|(?:{_LICENSE}|identifier) isc"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("lgpl", "general", f"(?:lesser|library) general {_PUBLIC_LICENSE}"),
    ("lgpl", "lgpl", "lgpl"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("mit", "mit", f"mit (?:style )?{_LICENSE}d?"),
    ("mit", "mit", "unter der mit lizenz|(?:licencia|licenza|licença) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft {_PUBLIC_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("odbl-1", "database", f"open database {_LICENSE}"),
    ("odbl-1", "odbl", "odbl"),
    ("odc-by-1", "attribution", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opubl-1", "publication", f"open publication {_LICENSE}"),
    ("osl", "software", f"the open software {_LICENSE}"),
    ("pddl-1", "dedication", f"public domain dedication and {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("psf-2", "python", f"python software foundation {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("qpl-1", "q", f"q {_PUBLIC_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}|under the same terms as ruby"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("spl-1", "sun", f"sun {_PUBLIC_LICENSE}"),
    ("sspl-1", "server", f"server side {_PUBLIC_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("upl-1", "universal", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|identifier zlib"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
)

# Usage terms that do not name a license.
_HINTS = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti riservati"),
    ("no-redistribution", "redistributed", f"may not be {_word_gap(5)}redistributed"),
    (
        "no-training",
        "used",
        "not be used (?:to train|for training) (?:ai|artificial intelligence)",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and |or )?)?{_NC} (?:use|purposes) only",
    ),
    ("public-domain", "domain", "is in the public domain"),
    (
        "research-only",
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
)

_BY_PRIORITY = {
    1.0: _LICENSE_TEXTS,
    0.9: _URLS,
    0.8: _VERSIONS,
    0.6: _NAMES,
    0.3: _HINTS,
}
SIGNATURES = tuple(
    Signature(*row, priority) for priority, rows in _BY_PRIORITY.items() for row in rows
)
