"""Known licence texts and notices, by identifier."""

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT_TERMS = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_WARRANTY}"""

_ISC_TERMS = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_WARRANTY}"""

#: ``(identifier, text)``; one identifier may have several texts.
LICENSE_TEXTS = [
    ("MIT", _MIT_TERMS),
    ("MIT", f"MIT License\n{_MIT_TERMS}"),
    ("MIT", f"The MIT License (MIT)\n{_MIT_TERMS}"),
    ("ISC", _ISC_TERMS),
    ("ISC", f"ISC License\n{_ISC_TERMS}"),
    ("0BSD", f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_TERMS}\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_TERMS}\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     f"or promote products derived from this software without specific prior written permission.\n{_BSD_WARRANTY}"),
    *((f"{name}", notice.format(text)) for name, text in [
        ("MIT", "the MIT License"), ("ISC", "the ISC License"),
        ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"),
        ("GPL-2.0", "the GNU General Public License, version 2"), ("GPL-3.0", "the GNU General Public License, version 3"),
        ("LGPL-3.0", "the GNU Lesser General Public License, version 3"), ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
        ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("CC0-1.0", "CC0 1.0"), ("CC-BY-4.0", "CC BY 4.0"),
        ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
        ("CC-BY-ND-4.0", "CC BY-ND 4.0"), ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0")]
      for notice in ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This software is licensed under {}.",
                     "Distributed under {}.")),
]

#: ``(identifier, digest)`` of the canonical form of long texts, each also without the appendix on how to apply the licence.
#: Made with ``licenses.text_digests``; they must be made anew when the canonical form changes.
LICENSE_DIGESTS = [(name, digest) for name, digests in {
    "Apache-2.0": """
        2b4a3f34572f63637f58db72bdacad38516a1e1e6788b08931d0a0d5c0be33dd
        45c5565dedc03ff2a570c67c5af611f8a3d0a0227c6e81d9fb11fbf0c004b959
        6530dac82be99e5bbcc128a6caf5bfdd0451a21fe23ac3df15ed85a1c550c859
        8318fc18753641674a0b35f73f00e865e8cceb1ed8b6eb85f62d4a5d5146a5f1
        """,
    "Artistic-1.0-Perl": """
        e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2
        """,
    "BSD-3-Clause": """
        21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651
        ede163f2edeebd1d089aa16b5c070d0cb609da9e4b54694c28813a0d4b3cbb7a
        """,
    "CC0-1.0": """
        96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f
        """,
    "GFDL-1.2": """
        5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71
        54ac735272717aced6ea284772b1c97ffbffb0fb718ed7ca609ec1fcbe6e8898
        61501da4fb94cceda16cd9affa2c77a91451ac2041c3baac644d4090c86855de
        8d636e2e2f248f9b102e9d9f78337901ec8bca3bfe91434cdcf261a01bf305b1
        """,
    "GFDL-1.3": """
        8b8b57bd195ed50d50edb5da1dd173b409fb9b075910c69726be7d0363c40008
        93d6108daecdddc5f284cf8f2512fb0d72f6e9ee12381feb9704ba194b00c3e6
        cdf3d9ad52a468f1e3a38b3cd70b6b38978b4acbb41cceee134bf4e2e6168fe4
        d651ff1557654d5aa24f6f7f68987b58e8d376b75beba4cab39a2dbf27de6930
        """,
    "GPL-1.0": """
        24bc5345819daf657c4709aebe2be24875e021dde1ced86cd813b9ae9ae62a60
        6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc
        89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70
        8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224
        90b42d1cf0f9ef747c945cda0a54d5bd16341c8491956c54b3f4f283efa0176a
        d408d9dad6e4560274412e743ec3ba01007197655029f60544c308bc54f80499
        """,
    "GPL-2.0": """
        0bfb659bf7eeb9921df1446a6a93beba70e0dc947eec10a42d26bb310dccd498
        6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808
        8607b1cff63e9a9dc468bf76327bdd0bb2d2abe09d6e8076427fd49236f46f29
        e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34
        e1bcfaf28e42eba7ac6b0aa31f0165c8241a74641090fe675acc693f1a3e5df1
        efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821
        """,
    "GPL-3.0": """
        092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191
        7d478223d8fcde6480339b8bbaadacf6b93d7007d04a13fbd30f71a80fd981a0
        a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68
        ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636
        c5dfddbc99d5359297177162fc4dba244c813c2b1d105bae18b52b8c9eca813e
        d9de3adc6f88fd297c319c8e5efae6a00c1606770b4d22bd8fdc95a7071b5251
        """,
    "LGPL-2.0": """
        430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2
        504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260
        61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908
        9ccbf81e2fd78db81966e466a22ed39318d0a4b4550cd69d1144dcf09722ff10
        9e78fa98415a9a8c863589ab742457328d22cd2319bbf585de04b27baf33a2be
        a1d17eaee69b0acf82494ed25367a5de1fc23474406d17ff81a7b1ee484363e2
        """,
    "LGPL-2.1": """
        48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4
        4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891
        a9cc8dda4023821e198a2e1bee36afc3e68fce90828780c7bac37ffe33565e15
        bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df
        e8ebe2513d0bd90d40bb6e894699a044e69aa9b44afada1fb47e767c3fed7f15
        f13ce8aa4b0cc0de7c3b73a95e705f217972ef8710e7c0a463342682e2e523de
        """,
    "LGPL-3.0": """
        3ce770135de37fc153de7af30789ebf6cf1e9ad54eb9b487647ea8aa9ccae9c2
        aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be
        """,
    "MPL-1.1": """
        3f0343dd4f3b064be36e0c6584737c9b7bb5c322721694563f9009e088ce96d1
        e0ef9dbd531e1144276348572887b7d756d42277c948f3a4f9d02d4634742d16
        """,
    "MPL-2.0": """
        4019e4c8fe9ede57c538b37b3332dc097a88c163e273bb6905d38316e63c2eb6
        """,
}.items() for digest in digests.split()]
