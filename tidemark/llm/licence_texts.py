"""Known licence texts, and the short notices that name a licence.

Full texts leave out the copyright line, which differs from owner to owner.  Long
ones are files in ``full_licences``, named after the licence and, behind an
underscore, the edition.  Notices are built from the openings and the names below.
"""

import re
from importlib.resources import files

AS_IS_MIT = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""" + AS_IS_MIT

AS_IS_ISC = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice
and this permission notice appear in all copies.
""" + AS_IS_ISC

ZERO_BSD = """
Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted.
""" + AS_IS_ISC

BSD_HEAD = """
Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.
"""

BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific
prior written permission.
"""

BSD_TAIL = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public
domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act
of relinquishment in perpetuity of all present and future rights to this software
under copyright law.
""" + AS_IS_MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "AUTHORS") + """
For more information, please refer to <https://unlicense.org>
"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no
event will the authors be held liable for any damages arising from the use of this
software.

Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that
you wrote the original software. If you use this software in a product, an
acknowledgment in the product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under
the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.
"""

END_OF_TERMS = "END OF TERMS AND CONDITIONS"
ADDRESS = r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA"
FORMER_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"


def circulating_forms(text: str) -> list[str]:
    """A long licence as it is passed on: with or without the advice after its terms, whose
    copyright line may be filled in, and with the present or the former address of its publisher."""
    terms = text.partition(END_OF_TERMS)[0]
    filled_in = re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", text)
    forms = [text, filled_in, terms, terms + END_OF_TERMS]
    return list(dict.fromkeys(forms + [re.sub(ADDRESS, FORMER_ADDRESS, form) for form in forms]))


def long_texts() -> dict[str, list[str]]:
    """All forms of the licences in ``full_licences``."""
    found: dict[str, list[str]] = {}
    for file in files(__package__).joinpath("full_licences").iterdir():
        licence = file.name.removesuffix(".txt").partition("_")[0]
        found.setdefault(licence, []).extend(circulating_forms(file.read_text("utf-8")))
    return found


FULL_TEXTS = {
    "MIT": [MIT, "MIT License\n" + MIT, "The MIT License (MIT)\n" + MIT, "The MIT License\n" + MIT],
    "ISC": [ISC, "ISC License\n" + ISC],
    "0BSD": [ZERO_BSD, "BSD Zero Clause License\n" + ZERO_BSD],
    "BSD-2-Clause": [BSD_HEAD + BSD_TAIL, "BSD 2-Clause License\n" + BSD_HEAD + BSD_TAIL],
    "BSD-3-Clause": [BSD_HEAD + BSD_NAMES + BSD_TAIL, "BSD 3-Clause License\n" + BSD_HEAD + BSD_NAMES + BSD_TAIL],
    "Unlicense": [UNLICENSE],
    "Zlib": [ZLIB, "zlib License\n" + ZLIB],
    **(LONG_TEXTS := long_texts()),
    "Apache-2.0": [APACHE_NOTICE, *LONG_TEXTS["Apache-2.0"]],
}

# Names by which notices call each licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL-3.0", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"CC-{kind}-4.0", f"Creative Commons {long} 4.0 International License"]
       for kind, long in {
           "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}

OPENINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under",
            *[f"This {work} is {given} under" for work in ("project", "software", "file", "code", "library", "program", "repository", "package")
              for given in ("licensed", "released", "distributed")],
            "SPDX-License-Identifier:"]


def notices(name: str) -> list[str]:
    """Every opening before a licence's name, with and without an article."""
    return [f"{opening} {article}{name}" for opening in OPENINGS for article in ("", "the ", "a ")]


KNOWN_TEXTS = {licence: FULL_TEXTS.get(licence, []) + [n for name in NAMES.get(licence, []) for n in notices(name)]
               for licence in sorted({*FULL_TEXTS, *NAMES})}
