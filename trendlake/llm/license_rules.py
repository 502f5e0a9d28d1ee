"""Normalisation rules, sentence patterns, matching rules and categories for license detection.

All patterns are Java regular expressions. ``$1`` in a name refers to the first capture group.
"""

# Licenses identified by name and version alone, mapped to their usual abbreviations.
_NAMED_LICENSES = {
    "business source license": "busl",
    "common development and distribution license": "cddl",
    "eclipse public license": "epl",
    "european union public license": "eupl",
    "(?:gnu )?free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "open (?:data commons open )?database license": "odbl",
    "(?:sil )?open font license": "ofl",
    "server side public license": "sspl",
}
_SHORT_NAMES = "|".join(_NAMED_LICENSES.values())
_ANY_NAME = rf"apache|[al]?gpl|mit|expat|boost|bsd|[234] clause|isc|cc0?|{_SHORT_NAMES}"
_CC_KIND = r"by(?: nc)?(?: sa| nd)?(?: \d\.\d)?"

# Prefilter: every known sentence contains one of these stems, so other sentences can be skipped.
# Grants are detected by their ``_UNDER`` prefix, regardless of the license name that follows.
CUES = (
    "licen[cs]|copyright|©|rights|permission|permitted|warrant|redistribut|endorse|acknowledg"
    "|domain|commons|gpl|cc0|cc[^a-z]+(?:by|zero|attribution)|misrepresent|distribution"
    "|under|subject|governed|advertising|altered|unencumbered"
)

# (pattern, canonical form) pairs, applied in order to a lowercased sentence whose punctuation has
# been replaced with single spaces.
NORMALISATION_RULES = (
    (r"licenc(?=e|ing)", "licens"),
    (r"\b(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"\b(?:gnu )?affero general public license", "agpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    *(
        (rf"\b{name}(?: {short_name}\b)?", short_name)
        for name, short_name in _NAMED_LICENSES.items()
    ),
    (r"\bcreative commons(?: cc\b)?", "cc"),
    (r"\bcc (?:zero|cc0)", "cc0"),
    (r"\bcc attribution", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:atives?|s)(?: works)?", "nd"),
    (r"(?: version | v ?|(?<=gpl)v)(?=\d)", " "),
    # Collapse a name followed by its abbreviation into one mention, so a negation covers both.
    (rf"\b(cc {_CC_KIND})(?: international)?(?: license)? (?=\1\b(?! nc| sa| nd))", ""),
    (r"\bcc0(?: 1\.0)?(?: universal)?(?: license)? (?=cc0 1\.0\b)", ""),
    (r"\bunder (?:either(?: of)?|both)", "under"),
    (
        rf" (?:or|and)(?= (?:the |an? )?(?:{_ANY_NAME})\b)(?<=\bunder .{{1,80}})",
        " or under",
    ),
)

_OFFERED = "licensed|released|distributed|available"
_UNDER = (
    r"(?:under|subject to|governed by|license) (?:the terms (?:and conditions )?of )?"
)
_GRANT = rf"{_UNDER}(?:the |an? )?"
_BY_FOUNDATION = r"(?: as published by the free software foundation)?(?: either)?"

# (sentence id, pattern) pairs, matched against normalised sentences.
SENTENCE_PATTERNS = (
    ("DENIAL", rf"(?:not|never|no longer)(?: (?:{_OFFERED}))?(?= under (?!any))"),
    ("ALTERNATIVE", r"or(?= under)"),
    ("COPYRIGHT", r"copyright (?:c |© )?\d{4}|© ?\d{4}"),
    ("RIGHTS_RESERVED", r"all rights reserved"),
    ("APACHE_GRANT:$1", rf"{_GRANT}apache (?:software )?(?:license )?(\d\.\d)"),
    (
        "APACHE_COMPLY",
        r"you may not use this file except in compliance with the license",
    ),
    ("APACHE_COPY", r"you may obtain a copy of the license at"),
    ("APACHE_AS_IS", r"distributed on an as is basis without warranties or conditions"),
    (
        "GNU_GRANT:$1-$2.0",
        rf"{_GRANT}([al]?gpl)(?: license)?{_BY_FOUNDATION} (\d)(?:\.0)?",
    ),
    ("GNU_GRANT:LGPL-2.1", rf"{_GRANT}lgpl(?: license)?{_BY_FOUNDATION} 2\.1"),
    ("GNU_ANY:$1", rf"{_GRANT}([al]?gpl)(?!(?: license)?{_BY_FOUNDATION} \d)"),
    ("GNU_LATER", r"or (?:at your option )?(?:any )?later"),
    ("GNU_NO_WARRANTY", r"in the hope that it will be useful but without any warranty"),
    ("GNU_COPY", r"you should have received a copy of the [al]?gpl"),
    (
        "MIT_NAME",
        rf"{_GRANT}(?:mit|expat)(?: license|(?= or under))|license mit|(?<=or )under mit",
    ),
    (
        "MIT_GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        r"the above copyright notice and this permission notice shall be included",
    ),
    ("AS_IS", r"the software is provided as is without warranty of any kind"),
    ("BOOST_NAME", rf"{_GRANT}boost software license"),
    ("BSD_NAME:$1", rf"{_GRANT}bsd ([234]) clause"),
    ("BSD_NAME:$1", rf"{_GRANT}([234]) clause bsd"),
    ("BSD_GRANT", r"redistribution and use in source and binary forms with or without"),
    (
        "BSD_SOURCE",
        r"redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD_ENDORSE",
        r"be used to endorse or promote products derived from this software",
    ),
    ("BSD_AS_IS", r"as is and any express(?:ed)? or implied warranties"),
    ("ISC_NAME", rf"{_GRANT}isc license"),
    (
        "ISC_GRANT",
        r"permission to use copy modify and (?:or )?distribute this software for any",
    ),
    ("ISC_NOTICE", r"copyright notice and this permission notice appear in all copies"),
    ("ISC_AS_IS", r"disclaims all warranties with regard to this software"),
    (
        "ZLIB_GRANT",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("ZLIB_ORIGIN", r"the origin of this software must not be misrepresented"),
    ("ZLIB_ALTERED", r"altered source versions must be plainly marked as such"),
    (
        "ZLIB_NOTICE",
        r"this notice may not be removed or altered from any source distribution",
    ),
    ("PUBLIC_GRANT:$1", rf"{_GRANT}((?:{_SHORT_NAMES})(?: \d\.\d)?)"),
    ("CC_GRANT:$1", rf"cc ({_CC_KIND})"),
    ("CC_ZERO", rf"{_GRANT}cc0|cc0 1\.0"),
    ("UNENCUMBERED", r"this is free and unencumbered software"),
    (
        "PUBLIC_DOMAIN",
        r"(?:released|dedicated|placed|work is) (?:into|to|in) the public domain",
    ),
    ("OTHER_GRANT", r"(?<!not |never |longer )licensed(?= under)"),
)

# Ids of generic phrases, mapped to a pattern that the same sentence must match for them to count.
CONTEXTS = {"GNU_LATER": "gpl|licens"}

# Ids that only modify a later id in the same sentence, and are ignored without one.
QUALIFIERS = ("DENIAL", "ALTERNATIVE")

# (license, sentence id sequence) pairs. A rule consumes the ids that it matches, so more specific
# rules come first. A rule with an empty name just discards its matches.
RULES = (
    (
        "",
        r"DENIAL(?: (?!ALTERNATIVE)\S+)?(?: GNU_LATER| ALTERNATIVE \S+)*+|ALTERNATIVE",
    ),
    (
        "Apache-$1",
        r"APACHE_GRANT:(\S+)(?: APACHE_COMPLY)?(?: APACHE_COPY)?(?: APACHE_AS_IS)?",
    ),
    ("$1-or-later", r"GNU_GRANT:(\S+) GNU_LATER(?: GNU_NO_WARRANTY)?(?: GNU_COPY)?"),
    ("$1-only", r"GNU_GRANT:(\S+)(?: GNU_NO_WARRANTY)?(?: GNU_COPY)?"),
    ("$1", r"GNU_ANY:(\S+)(?: GNU_NO_WARRANTY)?(?: GNU_COPY)?"),
    ("MIT", r"(?:MIT_NAME )?MIT_GRANT MIT_NOTICE(?: AS_IS)?"),
    ("MIT-0", r"MIT_GRANT AS_IS"),
    ("MIT", r"MIT_NAME"),
    (
        "BSD-4-Clause",
        r"BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSE(?: BSD_AS_IS)?",
    ),
    ("BSD-3-Clause", r"BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE(?: BSD_AS_IS)?"),
    ("BSD-2-Clause", r"BSD_GRANT BSD_SOURCE BSD_BINARY(?: BSD_AS_IS)?"),
    ("BSD-$1-Clause", r"BSD_NAME:(\d)"),
    ("BSL-1.0", r"BOOST_NAME"),
    ("ISC", r"ISC_GRANT ISC_NOTICE(?: ISC_AS_IS)?|ISC_NAME"),
    ("0BSD", r"ISC_GRANT ISC_AS_IS"),
    ("Zlib", r"ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED ZLIB_NOTICE"),
    ("ODbL$1", r"PUBLIC_GRANT:ODBL(\S*)"),
    ("$1", r"PUBLIC_GRANT:(\S+)"),
    ("CC-$1", r"CC_GRANT:(\S+)"),
    ("CC0-1.0", r"(?:PUBLIC_DOMAIN )?CC_ZERO"),
    ("Unlicense", r"UNENCUMBERED PUBLIC_DOMAIN(?: AS_IS)?"),
    ("Public-Domain", r"PUBLIC_DOMAIN"),
    # A boilerplate "all rights reserved" notice before a license text is part of that license.
    ("", r"COPYRIGHT RIGHTS_RESERVED(?= (?:OTHER_GRANT )?<)"),
    ("All-Rights-Reserved", r"(?:COPYRIGHT )?RIGHTS_RESERVED"),
    ("", r"OTHER_GRANT(?= <(?!All-))|COPYRIGHT|GNU_LATER"),
)

# (category, license pattern) pairs, ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    ("proprietary", r"All-Rights-Reserved"),
    ("restricted", r"CC-BY-N[CD]|BUSL|SSPL"),
    ("copyleft", r"[AL]?GPL|GFDL|MPL|EPL|EUPL|CDDL|ODbL|OFL|CC-BY-SA"),
    ("permissive", r"Apache|MIT|0?BSD|BSL|ISC|Zlib|CC-BY"),
    ("public_domain", r"CC0|Unlicense|Public-Domain"),
)
