"""Signatures for detecting licence names, notices and characteristic sentences.

Patterns are Java regular expressions applied to normalised text (lowercased words joined by single spaces) and match
whole words only: "Apache-2.0" becomes ``apache 2 0``. A rule's keywords are substrings that every match must contain.
"""

from collections.abc import Iterator
from typing import NamedTuple


class Signature(NamedTuple):
    """A rule that detects ``label`` with the given ``confidence``. A rule without a label only suppresses others."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


# (priority, confidence) for each kind of evidence, lowest priority first.
_MENTION = (10, 0.5)
_NAME = (20, 0.7)
_VERSION = (30, 0.8)
_VARIANT = (40, 0.85)
_LICENSE_TEXT = (50, 0.95)
_NEGATION = (90, 0.0)

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_APACHE = f"(?:apache (?:software )?{_LICENSE}|{_LICENSE} (?:identifier )?apache)"
_CDDL = f"common development and distribution {_LICENSE}"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"


def _build_signatures(
    evidence: tuple[int, float], *rules: tuple[str | None, str, str]
) -> list[Signature]:
    return [
        Signature(label, tuple(keywords.split("+")), pattern, *evidence)
        for label, keywords, pattern in rules
    ]


def _version_pattern(version: str) -> str:
    """Build a regex for a normalised version number, where a trailing ".0" is optional."""
    major, minor = version.split(".", 1)
    return (
        f"{major}(?: 0|(?! [0-9] ))"
        if minor == "0"
        else f"{major} {minor.replace('.', ' ')}"
    )


def _version_signatures(
    label: str, versions: str, *aliases: tuple[str, str]
) -> Iterator[Signature]:
    """Yield one signature for each combination of licence version and name alias."""
    for version in versions.split():
        rules = [
            (
                f"{label}-{version}",
                keywords,
                f"{name} ?{_VERSION_PREFIX}{_version_pattern(version)}",
            )
            for keywords, name in aliases
        ]
        yield from _build_signatures(_VERSION, *rules)


def _gnu_signatures(
    label: str, versions: str, keywords: str, name: str
) -> Iterator[Signature]:
    """Yield signatures for a GNU licence's full name and acronym, with and without the "or later" clause."""
    notice = (
        f"{name}(?: as published by the free software foundation(?: inc)?(?: either)?)?"
    )
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"
    yield from _version_signatures(label, versions, (keywords, notice), (label, label))
    for version in versions.split():
        suffix = f" ?{_VERSION_PREFIX}{_version_pattern(version)}{or_later}"
        rules = [(keywords, notice + suffix), (label, label + suffix)]
        yield from _build_signatures(
            _VARIANT, *[(f"{label}-{version}-or-later", *rule) for rule in rules]
        )


def _creative_commons_signatures() -> Iterator[Signature]:
    """Yield code, full name and URL signatures for the six CC BY licences. Licences with more terms take priority."""
    terms = {
        "nc": "non ?commercial",
        "sa": "share ?alike",
        "nd": "no ?deriv(?:s|atives|ative works)",
    }
    for codes in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(("cc", "by", *codes))
        code = " ".join(("by", *codes))
        name = " ".join(
            ("creative commons attribution", *(terms[term] for term in codes))
        )
        yield from _build_signatures(
            (_VERSION[0] + len(codes), _VERSION[1]),
            (label, "cc by", f"cc {code}"),
            (label, "commons+attribution", name),
            (label, "commons+creativecommons", f"creativecommons org licenses {code}"),
        )


_NEGATION_SIGNATURES = _build_signatures(
    _NEGATION,
    (
        None,
        "under+not ",
        f"not {_LICENSED_UNDER}(?:[^ ]+ ){{0,4}}?(?:{_LICENSE}|[al]?gpl(?:v[23])?)",
    ),
    (
        None,
        "under+no longer",
        f"no longer {_LICENSED_UNDER}(?:[^ ]+ ){{0,4}}?(?:{_LICENSE}|[al]?gpl(?:v[23])?)",
    ),
    (
        None,
        "compatible",
        f"(?:in)?compatible with the (?:[^ ]+ ){{0,4}}?(?:{_LICENSE}|[al]?gpl(?:v[23])?)",
    ),
    (None, "compatible+gpl", "[al]?gpl (?:in)?compatible"),
    (None, "public+domain", "(?:not|never) (?:yet )?(?:in|part of) the public domain"),
)

_LICENSE_TEXT_SIGNATURES = _build_signatures(
    _LICENSE_TEXT,
    (
        "mit",
        "permi+free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "permi+substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "mit",
        "under+mit",
        f"{_LICENSED_UNDER}mit(?! 0 | no attribution)(?: {_LICENSE})?",
    ),
    ("mit", "licen+spdx", "spdx license identifier mit(?! 0 )"),
    (
        "isc",
        "permi+without fee",
        "permission to use copy modify and (?:or )?distribute this software for any purpose"
        " with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "permi+without fee",
        "permission to use copy modify and or distribute this software for any purpose"
        " with or without fee is hereby granted the software is",
    ),
    (
        "bsd",
        "redistribut+binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "software+endorse",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "software+advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "permi+organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "zlib",
        "software+misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "software+unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "software+evil", "the software shall be used for good not evil"),
    (
        "hpnd",
        "permi+documentation",
        "permission to use copy modify (?:and )?distribute (?:and sell )?this software and"
        " its documentation for any purpose (?:and without fee )?is hereby granted",
    ),
    (
        "postgresql",
        "software+written agreement",
        "this software and its documentation for any purpose without fee and"
        " without a written agreement",
    ),
    (
        "fsfap",
        "permi+royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "permi+unlimited",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("apache-2.0", "apache+licenses", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "apache+foundation",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("mpl-2.0", "mozilla+mpl", "mozilla org mpl 2 0"),
    ("artistic-1.0-perl", "under+perl", "under the same terms as perl itself"),
    ("ruby", "under+ruby", "under the same terms as ruby"),
    ("cc0-1.0", "commons+publicdomain", "creativecommons org publicdomain zero 1 0"),
    (
        "cc0-1.0",
        "right+waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "gfdl",
        "licen+documentation",
        "a copy of the license is included in the section entitled gnu free documentation",
    ),
    (
        "gpl",
        "licen+take away",
        "licenses for most software (?:and other practical works )?are designed to take away"
        " your freedom to share and change (?:it|the works) by contrast the gnu general public license is",
    ),
    (
        "agpl-3.0",
        "licen+network server",
        "copyleft license for software and other kinds of works specifically designed"
        " to ensure cooperation with the community in the case of network server software",
    ),
    (
        "apache-2.0",
        "licen+compliance",
        "you may not use this file except in compliance with the license you may obtain"
        " a copy of the license at https? www apache org",
    ),
    (
        "apache-1.1",
        "apache+developed by",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "openssl",
        "software+openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "software+php", "this product includes php software freely available from"),
    (
        "bsd-3-clause-clear",
        "licen+patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "x11",
        "software+x consortium",
        "the name of the x consortium shall not be used in advertising or otherwise to"
        " promote the sale use or other dealings in this software",
    ),
    (
        "ncsa",
        "software+deal with",
        "to deal with the software without restriction including without limitation",
    ),
    (
        "tcl",
        "permi+authors hereby",
        "the authors hereby grant permission to use copy modify distribute and license",
    ),
    (
        "ofl",
        "software+font",
        "neither the font software nor any of its individual components",
    ),
    (
        "lppl",
        "public+latex",
        "may be distributed and or modified under the conditions of the latex project public",
    ),
    (
        "epl",
        "public+accompanying",
        "accompanying materials are made available under the terms of the eclipse public"
        " license which",
    ),
    (
        "eupl",
        "eupl+commission",
        "as soon they will be approved by the european commission subsequent versions of the"
        " eupl",
    ),
    (
        "cecill",
        "licen+french law",
        "governed by the cecill (?:[bc] )?license under french law",
    ),
    (
        "sqlite-blessing",
        "right+blessing",
        "disclaims copyright to this source code in place of a legal notice here is"
        " a blessing",
    ),
    ("ogl-uk", "public+sector", "contains public sector information licensed under"),
    (
        "us-government",
        "right+government",
        "work of the (?:u s|us|united states) government and is not subject to"
        " copyright",
    ),
    (
        "ietf-trust",
        "right+ietf",
        "ietf trust and the persons identified as the document authors all rights reserved",
    ),
    (
        "verbatim",
        "permi+verbatim",
        "verbatim copying and distribution of this entire article (?:is|are) permitted",
    ),
    ("personal-use", "permi+personal", "personal use of this material is permitted"),
    (
        "personal-use",
        "permi+classroom",
        "permission to make digital or hard copies of (?:all or part|part or all) of"
        " this work for personal or classroom use",
    ),
    (
        "proprietary",
        "redistribut+broadcast",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "permi+prohibited",
        "reproduction (?:in whole or in part )?without (?:prior )?(?:written )?"
        "permission is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "permi+reproduced",
        "no part of this (?:[^ ]+ ){1,3}may be reproduced (?:[^ ]+ ){0,40}?permission",
    ),
)

_VARIANT_SIGNATURES = _build_signatures(
    _VARIANT,
    (
        "mit-0",
        "licen+mit",
        f"mit (?:0|no attribution) {_LICENSE}|license identifier mit 0",
    ),
    ("bsd-1-clause", "bsd", "bsd 1 clause"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd|freebsd {_LICENSE}",
    ),
    ("bsd-2-clause-patent", "bsd+patent", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd",
    ),
    ("bsd-3-clause-clear", "bsd+clear", "bsd 3 clause clear|clear bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd"),
    ("0bsd", "bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("classpath-exception", "exception+classpath", "classpath exception"),
    ("llvm-exception", "exception+llvm", "llvm exceptions?"),
    ("gcc-exception", "exception+gcc", "gcc runtime library exception"),
    (
        "autoconf-exception",
        "exception+autoconf",
        "autoconf (?:configure script )?exception",
    ),
    ("bison-exception", "exception+bison", "bison (?:parser skeleton )?exception"),
    ("font-exception", "exception+font", "(?:gpl|with) font exception"),
    ("openjdk-assembly-exception", "exception+openjdk", "openjdk assembly exception"),
    ("universal-foss-exception", "exception+foss", "universal foss exception"),
    ("commons-clause", "commons+clause", f"commons clause {_LICENSE} condition"),
)

_VERSION_SIGNATURES = [
    *_gnu_signatures(
        "agpl", "1.0 3.0", "public+affero", f"(?:gnu )?affero general public {_LICENSE}"
    ),
    *_gnu_signatures(
        "lgpl",
        "2.0 2.1 3.0",
        "public+general",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
    ),
    *_gnu_signatures(
        "gpl", "1.0 2.0 3.0", "public+general", f"(?:gnu )?general public {_LICENSE}"
    ),
    *_version_signatures(
        "gfdl",
        "1.1 1.2 1.3",
        ("licen+documentation", f"gnu free documentation {_LICENSE}"),
        ("fdl", "g?fdl"),
    ),
    *_version_signatures("apache", "1.0 1.1 2.0", ("apache+licen", _APACHE)),
    *_version_signatures(
        "mpl", "1.0 1.1 2.0", ("mozilla", f"mozilla public {_LICENSE}"), (" mpl", "mpl")
    ),
    *_version_signatures(
        "epl",
        "1.0 2.0",
        ("public+eclipse", f"eclipse public {_LICENSE}"),
        (" epl", "epl"),
    ),
    *_version_signatures(
        "eupl",
        "1.1 1.2",
        ("public+european", f"european union public {_LICENSE}"),
        ("eupl", "eupl"),
    ),
    *_version_signatures(
        "cddl", "1.0 1.1", ("licen+development", _CDDL), ("cddl", "cddl")
    ),
    *_version_signatures(
        "artistic", "1.0 2.0", ("licen+artistic", f"artistic {_LICENSE}")
    ),
    *_version_signatures(
        "afl", "2.1 3.0", ("licen+academic", f"academic free {_LICENSE}")
    ),
    *_version_signatures(
        "osl", "2.1 3.0", ("licen+open software", f"open software {_LICENSE}")
    ),
    *_version_signatures(
        "ecl", "1.0 2.0", ("licen+educational", f"educational community {_LICENSE}")
    ),
    *_version_signatures(
        "ofl", "1.0 1.1", ("licen+font", f"(?:sil )?open font {_LICENSE}")
    ),
    *_version_signatures("zpl", "2.0 2.1", ("public+zope", f"zope public {_LICENSE}")),
    *_version_signatures(
        "ogl-uk", "1.0 2.0 3.0", ("licen+government", f"open government {_LICENSE}")
    ),
    *_creative_commons_signatures(),
]

_NAME_SIGNATURES = _build_signatures(
    _NAME,
    ("agpl", "public+affero", f"affero general public {_LICENSE}"),
    ("lgpl", "public+general", f"(?:lesser|library) general public {_LICENSE}"),
    ("gpl", "public+licen", f"(?:general|gnu) public {_LICENSE}"),
    ("gfdl", "licen+documentation", f"gnu free documentation {_LICENSE}"),
    (
        "mit",
        "licen+mit",
        f"mit (?:style |x11 )?{_LICENSE}d?|opensource org licenses mit|{_LICENSE} mit",
    ),
    ("mit", "licen+expat", f"expat {_LICENSE}"),
    ("apache", "apache+licen", f"apache (?:software |style )?{_LICENSE}d?"),
    ("bsd", "bsd+licen", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "licen+isc", f"isc {_LICENSE}|license identifier isc"),
    ("x11", "licen+x11", f"x11 {_LICENSE}"),
    ("zlib", "licen+zlib", f"zlib (?:libpng )?{_LICENSE}|license identifier zlib"),
    ("libpng", "licen+png", f"png reference library {_LICENSE}"),
    ("bsl-1.0", "licen+boost", f"boost software {_LICENSE}|boost org license 1 0"),
    ("ncsa", "licen+ncsa", f"ncsa open source {_LICENSE}"),
    ("postgresql", "licen+postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "licen+python", f"python software foundation {_LICENSE}"),
    ("php", "licen+php", f"php {_LICENSE}"),
    ("openssl", "licen+ssl", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "public+openldap", f"openldap public {_LICENSE}"),
    ("vim", "licen+vim", f"vim {_LICENSE}"),
    ("w3c", "licen+w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unicode", "licen+unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ftl", "licen+freetype", f"freetype (?:project )?{_LICENSE}"),
    ("upl-1.0", "permi+universal", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "licen+blue oak", f"blue oak model {_LICENSE}"),
    (
        "mulanpsl-2.0",
        "licen+mulan",
        f"mulan permissive software {_LICENSE}|licensed under (?:the )?mulan psl",
    ),
    ("wtfpl", "public+want to", f"do what the [^ ]+ you want to public {_LICENSE}"),
    ("beerware", "licen+beer", f"beer ?ware {_LICENSE}"),
    (
        "unlicense",
        "licen+unlicense",
        "the unlicense|unlicense org|license identifier unlicense",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "public+eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "licen+eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "public+european", f"european union public {_LICENSE}"),
    ("cddl", "licen+development", _CDDL),
    ("cpl-1.0", "public+common", f"common public {_LICENSE}"),
    ("cpal-1.0", "public+attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "public+ibm", f"ibm public {_LICENSE}"),
    ("apsl", "public+apple", f"apple public source {_LICENSE}"),
    ("npl", "public+netscape", f"netscape public {_LICENSE}"),
    ("qpl-1.0", "public+q public", f"q public {_LICENSE}"),
    ("lppl", "public+latex", f"latex project public {_LICENSE}"),
    ("erlpl-1.1", "public+erlang", f"erlang public {_LICENSE}"),
    ("ms-pl", "public+microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "licen+reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("artistic", "licen+artistic", f"artistic {_LICENSE}"),
    (
        "cecill",
        "licen+cecill",
        f"cecill (?:[bc] )?{_LICENSE}|{_LICENSE} (?:de logiciel libre )?cecill",
    ),
    ("sleepycat", "licen+sleepycat", f"sleepycat {_LICENSE}"),
    ("ofl", "licen+font", f"open font {_LICENSE}"),
    ("aal", "licen+assurance", f"attribution assurance {_LICENSE}"),
    ("afl", "licen+academic", f"academic free {_LICENSE}"),
    ("aladdin", "public+aladdin", f"aladdin free public {_LICENSE}"),
    ("apl-1.0", "public+adaptive", f"adaptive public {_LICENSE}"),
    ("arphic", "public+arphic", f"arphic public {_LICENSE}"),
    ("bitstream-vera", "licen+bitstream", f"bitstream vera (?:fonts? )?{_LICENSE}"),
    ("bittorrent", "licen+bittorrent", f"bittorrent open source {_LICENSE}"),
    ("bzip2", "licen+bzip2", f"bzip2 (?:and libbzip2 )?{_LICENSE}"),
    ("cal-1.0", "licen+autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("cern-ohl", "licen+cern", f"cern open hardware {_LICENSE}"),
    ("cnri-python", "licen+cnri", f"cnri (?:python|open source) {_LICENSE}"),
    ("condor-1.1", "public+condor", f"condor public {_LICENSE}"),
    ("cpol", "licen+code project", f"code project open {_LICENSE}"),
    ("curl", "licen+curl", f"(?:lib)?curl {_LICENSE}|license identifier curl"),
    ("design-science", "licen+design science", f"design science {_LICENSE}"),
    ("ecl", "licen+educational", f"educational community {_LICENSE}"),
    ("efl", "licen+eiffel", f"eiffel forum {_LICENSE}"),
    ("entessa", "public+entessa", f"entessa public {_LICENSE}"),
    ("eudatagrid", "licen+datagrid", f"eu datagrid software {_LICENSE}"),
    ("fair-source", "licen+fair source", f"fair source {_LICENSE}"),
    ("frameworx-1.0", "licen+frameworx", f"frameworx open {_LICENSE}"),
    ("freeimage", "public+freeimage", f"freeimage public {_LICENSE}"),
    ("gsoap", "public+gsoap", f"gsoap public {_LICENSE}"),
    ("hippocratic", "licen+hippocratic", f"hippocratic {_LICENSE}"),
    ("hpnd", "permi+historical", "historical permission notice and disclaimer"),
    ("icu", "licen+icu", f"icu {_LICENSE}"),
    ("ijg", "licen+jpeg", f"independent jpeg group (?:s )?{_LICENSE}"),
    ("imagemagick", "licen+imagemagick", f"imagemagick {_LICENSE}"),
    ("info-zip", "licen+info zip", f"info zip {_LICENSE}"),
    ("intel", "licen+intel", f"intel open source {_LICENSE}"),
    ("interbase-1.0", "public+interbase", f"interbase public {_LICENSE}"),
    ("ipa", "licen+ipa font", f"ipa font {_LICENSE}"),
    ("lal", "licen+art", f"licence art libre|free art {_LICENSE}"),
    ("liliq", "licen+libre du", "licence libre du qu[éÉe]bec"),
    ("lpl", "public+lucent", f"lucent public {_LICENSE}"),
    ("miros", "licen+miros", f"miros {_LICENSE}"),
    ("motosoto", "licen+motosoto", f"motosoto (?:open source )?{_LICENSE}"),
    ("ms-lpl", "public+microsoft", f"microsoft limited public {_LICENSE}"),
    ("ms-rsl", "licen+microsoft", f"microsoft reference source {_LICENSE}"),
    ("ngpl", "public+nethack", f"nethack general public {_LICENSE}"),
    ("nlod", "licen+norwegian", f"norwegian {_LICENSE} for open government data"),
    ("nokia", "licen+nokia", f"nokia open source {_LICENSE}"),
    ("nposl-3.0", "licen+non profit", f"non profit open software {_LICENSE}"),
    ("npsl", "public+nmap", f"nmap public source {_LICENSE}"),
    ("ntp", "licen+ntp", f"ntp {_LICENSE}"),
    ("oclc-2.0", "public+oclc", f"oclc research public {_LICENSE}"),
    ("ogl-canada", "licen+canada", f"open government {_LICENSE} canada"),
    ("ogtsl", "licen+test suite", f"open group test suite {_LICENSE}"),
    ("opl-uk", "licen+parliament", f"open parliament {_LICENSE}"),
    ("opubl-1.0", "public+open publication", f"open publication {_LICENSE}"),
    ("osl", "licen+open software", f"open software {_LICENSE}"),
    ("parity", "public+parity", f"parity public {_LICENSE}"),
    ("prosperity", "public+prosperity", f"prosperity public {_LICENSE}"),
    ("rpl", "public+reciprocal", f"reciprocal public {_LICENSE}"),
    ("rpsl-1.0", "public+realnetworks", f"realnetworks public source {_LICENSE}"),
    ("rsal", "licen+redis source", f"redis source available {_LICENSE}"),
    ("rscpl", "public+ricoh", f"ricoh source code public {_LICENSE}"),
    ("ruby", "licen+ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sendmail", "licen+sendmail", f"sendmail (?:open source )?{_LICENSE}"),
    ("sgi-b", "licen+sgi", f"sgi free software {_LICENSE} b"),
    ("shl", "licen+solderpad", f"solderpad hardware {_LICENSE}"),
    ("simpl-2.0", "public+simple", f"simple public {_LICENSE}"),
    ("sissl", "licen+sun industry", f"sun industry standards source {_LICENSE}"),
    ("spl-1.0", "public+sun public", f"sun public {_LICENSE}"),
    ("sugarcrm", "public+sugarcrm", f"sugarcrm public {_LICENSE}"),
    ("tapr-ohl", "licen+tapr", f"tapr open hardware {_LICENSE}"),
    ("ubuntu-font", "licen+ubuntu", f"ubuntu font {_LICENSE}"),
    ("vsl-1.0", "licen+vovida", f"vovida software {_LICENSE}"),
    ("watcom-1.0", "public+watcom", f"open watcom public {_LICENSE}"),
    ("wxwindows", "licen+wxwi", f"wxwi(?:ndows|dgets) (?:library )?{_LICENSE}"),
    ("xfree86", "licen+xfree86", f"xfree86 (?:1 1 )?{_LICENSE}"),
    ("ypl", "public+yahoo", f"yahoo public {_LICENSE}"),
    ("zend-2.0", "licen+zend", f"zend (?:engine )?{_LICENSE}"),
    ("zimbra", "public+zimbra", f"zimbra public {_LICENSE}"),
    ("zpl", "public+zope", f"zope public {_LICENSE}"),
    ("sspl-1.0", "public+server side", f"server side public {_LICENSE}"),
    ("busl-1.1", "licen+business", f"business source {_LICENSE}"),
    ("elastic", "licen+elastic", f"elastic {_LICENSE}"),
    ("fsl", "licen+functional", f"functional source {_LICENSE}"),
    (
        "polyform",
        "licen+polyform",
        f"polyform (?:noncommercial|small business|shield|strict) {_LICENSE}",
    ),
    ("openrail", "licen+rail", f"open ?rail (?:m )?{_LICENSE}"),
    ("odbl-1.0", "licen+database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons+open data", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "public+dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "licen+community data",
        "community data license agreement permissive",
    ),
    (
        "cdla-sharing",
        "licen+community data",
        "community data license agreement sharing",
    ),
    ("ogl-uk", "licen+government", f"open government {_LICENSE}"),
    ("etalab-2.0", "licen+ouverte", "licence ouverte"),
    ("dl-de", "lizenz", "datenlizenz deutschland"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons+zero", "creative commons zero"),
    (
        "public-domain",
        "public+domain",
        "(?:dedicated to|released into|placed in(?:to)?|is in) the public domain",
    ),
    ("public-domain", "public+mark", "public domain mark"),
    ("all-rights-reserved", "right+reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("proprietary", "licen+end user", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
)

_MENTION_SIGNATURES = _build_signatures(
    _MENTION,
    ("agpl", "gpl", "agpl"),
    ("lgpl", "gpl", "lgpl"),
    ("gpl", "gpl", "(?:gnu|the) gpl|gpl licen[cs]ed?"),
    ("gfdl", "fdl", "gfdl"),
    ("creative-commons", "commons+creative", "creative commons"),
    ("creative-commons", "right+reserved", "some rights reserved"),
)

# When matches have the same priority and span, the earlier rule takes precedence.
SIGNATURES = (
    *_NEGATION_SIGNATURES,
    *_LICENSE_TEXT_SIGNATURES,
    *_VARIANT_SIGNATURES,
    *_VERSION_SIGNATURES,
    *_NAME_SIGNATURES,
    *_MENTION_SIGNATURES,
)

# Literal phrases mapped to their labels. Every occurrence is counted, regardless of signature matches.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
