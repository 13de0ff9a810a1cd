"""Licence signatures as ordered rules of keyword and regular expression.

Patterns run on normalised text: lower-cased words of letters and digits, one blank between
them.  A rule is only tried on texts that contain its keyword as a whole word, so the keyword
must be part of everything its pattern matches.  Earlier rules have the better priority.
"""

from __future__ import annotations

import re

# Sentences that occur in one licence's own text: label, keyword, pattern.
TEXTS = [
    ("mit", "sublicense", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files.{0,160}? sublicense"),
    ("mit-0", "sublicense", r"permission is hereby granted free of charge to any person obtaining a copy.{0,200}? sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-2-clause", "redistributions", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("apache-2", "apache", r"you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("apache-2", "apache", r"apache license version 2 0 january 2004"),
    ("gpl-3", "gnu", r"gnu general public license version 3 29 june 2007"),
    ("gpl-2", "gnu", r"gnu general public license version 2 june 1991"),
    ("lgpl-3", "gnu", r"gnu lesser general public license version 3 29 june 2007"),
    ("lgpl-2.1", "gnu", r"gnu lesser general public license version 2 1 february 1999"),
    ("agpl-3", "gnu", r"gnu affero general public license version 3 19 november 2007"),
    ("gpl", "gnu", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "gnu", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "gnu", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "gnu", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2", "eclipse", r"made available under the terms of the eclipse public license 2 0"),
    ("epl-1", "eclipse", r"made available under the terms of the eclipse public license v1 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1", "waived", r"has waived all copyright and related or neighboring rights"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("bsl-1", "boost", r"boost software license version 1 0 august 17th 2003"),
    ("ofl-1.1", "sil", r"this font software is licensed under the sil open font license version 1 1"),
    ("public-domain", "domain", r"(?:has been |is )?(?:placed|released|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", r"(?:copyright .{1,60}? )?all rights reserved"),
    ("proprietary", "unauthorized", r"unauthorized copying of this (?:file|software|document)(?: via any medium)? is strictly prohibited"),
    ("proprietary", "confidential", r"proprietary and confidential"),
]

# Licences by name: label, identifier in machine-readable tags, keyword, name.
NAMES = [
    ("mit-0", "MIT-0", "mit", r"mit (?:no attribution|0)(?: license)?"),
    ("mit", "MIT", "mit", r"mit(?: x11| expat)? licen[cs]e"),
    ("isc", "ISC", "isc", r"isc licen[cs]e"),
    ("0bsd", "0BSD", "bsd", r"(?:zero clause|0 clause) bsd(?: license)?"),
    ("bsd-2-clause", "BSD-2-Clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?|bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "BSD-3-Clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd(?: license)?|bsd 3 clause(?: license)?"),
    ("bsd-4-clause", "BSD-4-Clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: license)?|bsd 4 clause(?: license)?"),
    ("bsd", "BSD", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("apache-1.1", "Apache-1.1", "apache", r"apache(?: software)? license (?:version |v ?)?1 1"),
    ("apache-2", "Apache-2.0", "apache", r"apache(?: software)? license,? ?(?:version |v ?)?2(?: 0)?"),
    ("apache", "Apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("agpl-3", "AGPL-3.0", "affero", r"(?:gnu )?affero general public license (?:version |v ?)?3(?: 0)?"),
    ("agpl", "AGPL", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-2.1", "LGPL-2.1", "lesser", r"(?:gnu )?lesser general public license (?:version |v ?)?2 1"),
    ("lgpl-3", "LGPL-3.0", "lesser", r"(?:gnu )?lesser general public license (?:version |v ?)?3(?: 0)?"),
    ("lgpl", "LGPL", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2", "LGPL-2.0", "library", r"(?:gnu )?library general public license(?: (?:version |v ?)?2(?: 0)?)?"),
    ("gpl-2", "GPL-2.0", "general", r"(?:gnu )?general public license (?:version |v ?)?2(?: 0)?"),
    ("gpl-3", "GPL-3.0", "general", r"(?:gnu )?general public license (?:version |v ?)?3(?: 0)?"),
    ("gpl", "GPL", "general", r"(?:gnu )?general public license"),
    ("agpl-3", "AGPL-3.0-only", "agpl", r"(?:gnu )?agpl (?:version |v ?)?3(?: 0)?"),
    ("lgpl", "LGPL-2.1-only", "lgpl", r"(?:gnu )?lgpl(?: (?:version |v ?)?[23](?: [01])?)?"),
    ("gpl-2", "GPL-2.0-only", "gpl", r"(?:gnu )?gpl (?:version |v ?)?2(?: 0)?"),
    ("gpl-3", "GPL-3.0-only", "gpl", r"(?:gnu )?gpl (?:version |v ?)?3(?: 0)?"),
    ("gpl-2", "GPL-2.0-or-later", "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-3", "GPL-3.0-or-later", "gplv3", r"(?:gnu )?gplv3"),
    ("gfdl", "GFDL-1.3", "documentation", r"(?:gnu )?free documentation license"),
    ("mpl-1.1", "MPL-1.1", "mozilla", r"mozilla public license (?:version |v ?)?1 1"),
    ("mpl-2", "MPL-2.0", "mozilla", r"mozilla public license (?:version |v ?)?2(?: 0)?"),
    ("mpl", "MPL", "mozilla", r"mozilla public licen[cs]e"),
    ("epl-1", "EPL-1.0", "eclipse", r"eclipse public license (?:version |v ?)?1(?: 0)?"),
    ("epl-2", "EPL-2.0", "eclipse", r"eclipse public license (?:version |v ?)?2(?: 0)?"),
    ("edl-1", "EDL-1.0", "eclipse", r"eclipse distribution license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("cddl-1", "CDDL-1.0", "cddl", r"cddl(?: (?:version |v ?)?1 [01])?"),
    ("cddl-1", "CDDL-1.1", "development", r"common development and distribution license"),
    ("cpl-1", "CPL-1.0", "common", r"common public license"),
    ("eupl-1.2", "EUPL-1.2", "european", r"european union public licen[cs]e"),
    ("artistic-2", "Artistic-2.0", "artistic", r"artistic license 2(?: 0)?"),
    ("artistic-1", "Artistic-1.0", "artistic", r"artistic licen[cs]e"),
    ("zlib", "Zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("bsl-1", "BSL-1.0", "boost", r"boost software license"),
    ("ms-pl", "MS-PL", "microsoft", r"microsoft public license"),
    ("ms-rl", "MS-RL", "microsoft", r"microsoft reciprocal license"),
    ("python-2", "Python-2.0", "python", r"python software foundation license"),
    ("php-3", "PHP-3.01", "php", r"php license"),
    ("postgresql", "PostgreSQL", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "OpenSSL", "openssl", r"openssl license"),
    ("ncsa", "NCSA", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? license"),
    ("w3c", "W3C", "w3c", r"w3c software (?:notice and )?license"),
    ("ofl-1.1", "OFL-1.1", "font", r"(?:sil )?open font license(?: (?:version )?1 1)?"),
    ("odbl-1", "ODbL-1.0", "database", r"open (?:data commons open )?database license"),
    ("odc-by-1", "ODC-By-1.0", "commons", r"open data commons attribution license"),
    ("pddl-1", "PDDL-1.0", "dedication", r"public domain dedication and license"),
    ("unlicense", "Unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "WTFPL", "wtfpl", r"wtfpl"),
    ("cc0-1", "CC0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-sa", "CC-BY-NC-SA-4.0", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "CC-BY-NC-ND-4.0", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "CC-BY-NC-4.0", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-sa", "CC-BY-SA-4.0", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "CC-BY-ND-4.0", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by", "CC-BY-4.0", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "CC-BY-NC-SA-3.0", "creative", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "CC-BY-NC-ND-3.0", "creative", r"creative commons attribution non ?commercial no ?deriv(?:s|atives)(?: [1-4] [05])?"),
    ("cc-by-nc", "CC-BY-NC-3.0", "creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-sa", "CC-BY-SA-3.0", "creative", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "CC-BY-ND-3.0", "creative", r"creative commons attribution no ?deriv(?:s|atives)(?: [1-4] [05])?"),
    ("cc-by", "CC-BY-3.0", "creative", r"creative commons attribution(?: [1-4] [05])?"),
    ("cc", "CC-PDDC", "creative", r"creative commons(?: public)? licen[cs]e"),
    ("llama-2", "Llama-2", "llama", r"llama 2 community license"),
    ("llama-3", "Llama-3", "llama", r"llama 3(?: [123])? community license"),
    ("openrail", "OpenRAIL", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?(?: license)?"),
    ("busl-1.1", "BUSL-1.1", "business", r"business source license(?: 1 1)?"),
    ("sspl-1", "SSPL-1.0", "server", r"server side public license"),
    ("elastic-2", "Elastic-2.0", "elastic", r"elastic license(?: 2(?: 0)?)?"),
    ("upl-1", "UPL-1.0", "universal", r"universal permissive license"),
    ("osl-3", "OSL-3.0", "open", r"open software license(?: (?:version |v ?)?3(?: 0)?)?"),
    ("afl-3", "AFL-3.0", "academic", r"academic free license(?: (?:version |v ?)?3(?: 0)?)?"),
    ("ecl-2", "ECL-2.0", "educational", r"educational community license"),
]

GRANT = (r"(?:licensed|released|distributed|redistributed|published|provided|available|covered) under "
         r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})")


def license_rules() -> list[dict]:
    """All rules in priority order: own text, machine-readable tag, grant by name, bare name."""
    tags = [(label, "spdx", "spdx license identifier " + re.sub(r"[^0-9a-z]+", " ", tag.lower()))
            for label, tag, _, _ in sorted(NAMES, key=lambda rule: -len(rule[1]))]
    grants = [(label, keyword, GRANT.format(name=name)) for label, _, keyword, name in NAMES]
    names = [(label, keyword, name) for label, _, keyword, name in NAMES]
    return [{"priority": priority, "label": label, "keyword": keyword, "pattern": rf"(?<= )(?:{pattern})(?= )"}
            for priority, (label, keyword, pattern) in enumerate(TEXTS + tags + grants + names)]
