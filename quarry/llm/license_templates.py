"""License wording as templates: ``[...]`` may be missing, and ``{n}`` stands for up to n words of the licensor's own."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_ENDORSEMENT = """[3.] Neither the name of {12} nor the names of [its] contributors may be used to endorse or promote products derived
    from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

#: Label and wording of public license notices and short license texts.
LICENSES = {
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER,
    "mpl-2.0-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. [If a copy of the MPL was
        not distributed with this file, You can obtain one at {8}]""",
    "lgpl-notice": """This {1} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; {12} any later version.""",
    "agpl-notice": """This {1} is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, {12} any later version.""",
    "apache-2.0": """[This file is] Licensed under the Apache License Version 2.0""",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at {8} Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "gpl-2.0": """licensed under the [terms of the] GNU General Public License version 2""",
    "gpl-3.0": """licensed under the [terms of the] GNU General Public License version 3""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, {12} any later version.""",
    "cc-by-4.0": """licensed under [a] Creative Commons Attribution 4.0 [International License]""",
    "cc-by-nc-4.0": """Licensed under CC BY-NC 4.0""",
    "mit-reference": """[This software is] Released under the MIT License""",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of {8} (the "Software"), to deal in
        the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice [(including the next
        paragraph)] shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
        WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {8} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}

#: Phrases that alone name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
