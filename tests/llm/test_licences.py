from galley.llm.licences import SENTENCES, licences

from .rows import empty


def test_rules_need_their_sentences_in_order(spark):
    mit = [SENTENCES[s] for s in ("mit-grant", "mit-condition", "as-is")]
    texts = [None, "", "Some text without a full stop\nReleased under the MIT License.", "\n".join(mit),
             "# " + mit[0].replace("\n", "\n# ") + "\n# " + "\n# ".join(mit[1:]), "\n".join(mit[::-1]),
             "We discussed the MIT License.", SENTENCES["apache-notice"] + " " + SENTENCES["gpl3-notice"]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = sorted((r.doc_id, r.licence) for r in licences(docs).collect())
    assert found == [(2, "MIT"), (3, "MIT"), (4, "MIT"), (7, "Apache-2.0"), (7, "GPL-3.0-only")]
    assert licences(empty(spark)).collect() == []


NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This project is licensed under the MIT License": "MIT",
    "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": "MIT",
    "Released under the GNU General Public License v2.0.": "GPL-2.0-only",
    "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1-only",
    "This library is licensed under the GNU LGPL v3.": "LGPL-3.0-only",
    "This software is released under the AGPLv3.": "AGPL-3.0-only",
    "Licensed under the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "Licensed under the ISC License.": "ISC",
    "Distributed under the BSD 2-Clause License.": "BSD-2-Clause",
    "Distributed under the 3-Clause BSD License.": "BSD-3-Clause",
    "Released under CC0 1.0 Universal.": "CC0-1.0",
    "Released under the Unlicense.": "Unlicense",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.""": "MPL-2.0",
    """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""": "Apache-2.0",
    SENTENCES["gpl-grant-3"] + "\n\n" + SENTENCES["gpl-warranty"]: "GPL-3.0-or-later",
    **{SENTENCES[sentence]: licence for sentence, licence in {
        "lgpl-grant-2.1": "LGPL-2.1-or-later", "lgpl-grant-3": "LGPL-3.0-or-later", "agpl-grant-3": "AGPL-3.0-or-later",
        "isc-grant": "ISC", "cc0-grant": "CC0-1.0", "unlicense-grant": "Unlicense"}.items()},
}


def test_common_licences_are_known(spark):
    docs = spark.createDataFrame([(i, f"Some text.\n{t}") for i, t in enumerate(NOTICES)], "doc_id long, text string")
    found = sorted((r.doc_id, r.licence) for r in licences(docs).collect())
    assert found == list(enumerate(NOTICES.values()))
