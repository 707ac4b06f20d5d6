"""Known licence sentences and the sequences of them that make a licence.

Sentences are given in their published wording; case, punctuation and line breaks do not matter when
they are matched.  Rules are tried in order, so a longer sequence stands before those it contains.
"""

SENTENCES = {
    # Short declarations
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "apache-2-licensed": "Licensed under the Apache License, Version 2.0.",
    "bsd-licensed": "Licensed under the BSD License.",
    "gpl-2-licensed": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-licensed": "This work is licensed under the GNU General Public License, version 3.",
    "cc0-licensed": "Licensed under CC0 1.0.",
    "cc-by-licensed": "Licensed under CC BY 4.0.",
    "cc-by-sa-licensed": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-licensed": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd-licensed": "Licensed under CC BY-ND 4.0.",
    "rights-reserved": "All rights reserved.",
    # MIT and ISC
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "mit-as-is": "The Software is provided \"as is\", without warranty of any kind, express or implied, including but "
                 "not limited to the warranties of merchantability, fitness for a particular purpose and "
                 "noninfringement.",
    "mit-liability": "In no event shall the authors or copyright holders be liable for any claim, damages or other "
                     "liability, whether in an action of contract, tort or otherwise, arising from, out of or in "
                     "connection with the Software or the use or other dealings in the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                 "all copies.",
    # BSD
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "bsd-author-name": "The name of the author may not be used to endorse or promote products derived from this software "
                       "without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement:",
    # Apache 2.0 file header
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-comply": "you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    # GNU file headers
    "gpl-2-header": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation, either version 2 of the License, or (at your option) "
                    "any later version.",
    "gpl-3-header": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                    "any later version.",
    "lgpl-3-header": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                     "License as published by the Free Software Foundation, either version 3 of the License, or (at "
                     "your option) any later version.",
    "gpl-2-only-header": "you can redistribute it and/or modify it under the terms of the GNU General Public License version "
                         "2 as published by the Free Software Foundation.",
    "gpl-2-only-terms": "you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public "
                        "License as published by the Free Software Foundation.",
    "gpl-3-only-header": "you can redistribute it and/or modify it under the terms of the GNU General Public License version "
                         "3 as published by the Free Software Foundation.",
    "lgpl-2-header": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                     "published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any "
                     "later version.",
    "agpl-3-header": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                     "later version.",
    # Others
    "epl-2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "bsl-grant": "Distributed under the Boost Software License, Version 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions:",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

# Names that licensees put in, as patterns over lower-case words, and what the sentences above have there.
VARIABLE_PARTS = [
    (r"^neither the names? of .+ nor the names of (?:its|their|the|other) contributors may",
     "neither the name of the copyright holder nor the names of its contributors may"),
    (r"^in no event shall .+ be liable for any claim damages or other",
     "in no event shall the authors or copyright holders be liable for any claim damages or other"),
]

RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-comply", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-comply"]),
    ("ISC", ["isc-grant"]),
    ("GPL-2.0-or-later", ["gpl-2-header"]),
    ("GPL-3.0-or-later", ["gpl-3-header"]),
    ("GPL-2.0-only", ["gpl-2-only-header"]),
    ("GPL-2.0-only", ["gpl-2-only-terms"]),
    ("GPL-3.0-only", ["gpl-3-only-header"]),
    ("LGPL-2.1-or-later", ["lgpl-2-header"]),
    ("LGPL-3.0-or-later", ["lgpl-3-header"]),
    ("AGPL-3.0-or-later", ["agpl-3-header"]),
    ("EPL-2.0", ["epl-2-header"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("MPL-2.0", ["mpl-2-header"]),
    ("Unlicense", ["unlicense-grant"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-2-licensed"]),
    ("BSD", ["bsd-licensed"]),
    ("GPL-2.0-only", ["gpl-2-licensed"]),
    ("GPL-3.0-only", ["gpl-3-licensed"]),
    ("CC0-1.0", ["cc0-licensed"]),
    ("CC-BY-4.0", ["cc-by-licensed"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-licensed"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-licensed"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-licensed"]),
    ("All-Rights-Reserved", ["rights-reserved"]),
]
