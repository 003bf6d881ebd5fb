"""Licence texts and notices to look for, by SPDX identifier."""

from __future__ import annotations

import pkgutil
from itertools import product

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_SOURCE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _file(name: str) -> str:
    return pkgutil.get_data(__package__, f"licenses/{name}.txt").decode("utf-8")


#: Whole texts.
TEXTS: dict[str, str] = {
    "MIT": f"""MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{_AS_IS}""",
    "ISC": f"""ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

{_ISC_WARRANTY}""",
    "0BSD": f"""Zero-Clause BSD

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

{_ISC_WARRANTY}""",
    "BSD-2-Clause": f"""BSD 2-Clause License

{_BSD_SOURCE}

{_BSD_WARRANTY}""",
    "BSD-3-Clause": f"""BSD 3-Clause License

{_BSD_SOURCE}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

{_BSD_WARRANTY}""",
    **{name: _file(name) for name in ("Apache-2.0", "BSL-1.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
                                      "MPL-2.0", "Unlicense", "Zlib")},
}

_NUMBERS = (("1. Redistributions", "Redistributions"), ("2. Redistributions", "Redistributions"))
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
              "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")
_CC0_PREFACE = " ".join(TEXTS["CC0-1.0"].partition("CC0 1.0 Universal")[2].partition("Statement of Purpose")[0].split())

#: Phrases of a text, titles first, each with what other copies have in its place.
WORDINGS: dict[str, tuple[tuple[str, ...], ...]] = {
    "MIT": (("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT", "Expat License", ""),),
    "ISC": (("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC", ""),
            ("modify, and/or distribute", "modify, and distribute")),
    "0BSD": (("Zero-Clause BSD", "BSD Zero Clause License", "Zero-Clause BSD License", "BSD 0-Clause License", "0BSD",
              ""),),
    "BSD-2-Clause": (("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License',
                      "Simplified BSD License", "BSD License", "The BSD License", ""), *_NUMBERS),
    "BSD-3-Clause": (("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License',
                      "New BSD License", "Modified BSD License", "BSD License", "The BSD License", ""), *_NUMBERS,
                     ("3. Neither", "Neither")),
    "Apache-2.0": (("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                    "Apache License Version 2.0, January 2004", ""),),
    "BSL-1.0": (("Boost Software License - Version 1.0 - August 17th, 2003", "Boost Software License 1.0",
                 "Boost Software License", ""),),
    "CC0-1.0": (("Creative Commons Legal Code CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal",
                 "CC0 1.0 Universal", ""), (_CC0_PREFACE, "")),
    "GPL-2.0": (("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "GNU GENERAL PUBLIC LICENSE", ""),
                ("GNU Lesser General", "GNU Library General"), _ADDRESSES),
    "GPL-3.0": (("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GNU GENERAL PUBLIC LICENSE", ""),
                ("licenses/why-not-lgpl", "philosophy/why-not-lgpl")),
    "LGPL-2.1": (("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", "GNU LESSER GENERAL PUBLIC LICENSE", ""),
                 _ADDRESSES),
    "LGPL-3.0": (("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GNU LESSER GENERAL PUBLIC LICENSE", ""),),
    "MPL-2.0": (("Mozilla Public License Version 2.0 ==================================",
                 "Mozilla Public License, version 2.0", "Mozilla Public License", ""),),
    "Unlicense": (("This is free and unencumbered", "The Unlicense This is free and unencumbered",
                   "Unlicense This is free and unencumbered"),),
    "Zlib": (("This software is provided 'as-is'", "zlib License This software is provided 'as-is'",
              "The zlib License This software is provided 'as-is'"),),
}
#: Phrases before which copies may end, as what follows only explains how to apply the licence.
ENDS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("END OF TERMS AND CONDITIONS", "APPENDIX: How to apply"),
    "GPL-2.0": ("END OF TERMS AND CONDITIONS", "How to Apply These Terms"),
    "GPL-3.0": ("END OF TERMS AND CONDITIONS", "How to Apply These Terms"),
    "LGPL-2.1": ("END OF TERMS AND CONDITIONS", "How to Apply These Terms"),
    "Unlicense": ("For more information, please refer",),
}


def forms(name: str, text: str) -> set[str]:
    """The text, on one line, in each usual title, wording and ending."""
    plain, wordings = " ".join(text.split()), WORDINGS.get(name, ())
    found = set()
    for chosen in product(*wordings):
        form = plain
        for phrases, phrase in zip(wordings, chosen):
            form = form.replace(phrases[0], phrase)
        found |= {form, *(form.partition(end)[0] for end in ENDS.get(name, ()))}
    return found

#: Sentences that name the licence of a text, each on a line of its own.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License");'),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"),
    "GPL-2.0": ("Licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
                     ),
    "CC0-1.0": ("Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"),
}
