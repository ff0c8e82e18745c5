import random

from frictionlens.llm import licences

ROWS = "doc_id long, text string, licences string"


def test_notices_are_found_and_other_lines_are_not(spark):
    rng = random.Random(1)
    line = lambda: " ".join(rng.choice("the of and work is under terms this free public general version software to use".split()) for _ in range(12))
    texts = {i: "\n".join(line() for _ in range(6)) for i in range(100)}
    texts |= {100: "é\n\nReleased under the MIT License.\nmore", 101: "* licensed under the apache license, version 2.0", 102: "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.", 103: None, 104: "", 105: "the driver's license of the apache pilot", 106: "word " * 60_000}
    found = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame([(i, t, "") for i, t in texts.items()], ROWS)).collect()}
    families = {i: [n.family for n in notices] for i, notices in found.items() if notices}
    assert families == {100: ["mit"], 101: ["apache"], 102: ["cc-by-nc", "gpl"]}
    notice = found[100][0]
    assert texts[100].encode()[notice.start : notice.end] == b"Released under the MIT License"


def test_wrapped_notices_are_found(spark):
    texts = {
        "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "mit": "é\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction",
        "bsd": " * Redistribution and use in source and binary forms, with or without\r\n * modification, are permitted provided that the following conditions are met:\r\n * 1.",
        "": "This program is free to all\nunder the terms of the house.\n\nThe general public can use it",
    }
    plain = [(f"plain {i}", f"a line about software {i}\nand the terms of its use", "") for i in range(50)]
    rows = licences.find_licences(spark.createDataFrame([*((k, t, "") for k, t in texts.items()), *plain], "name string, text string, licences string")).collect()
    found = {r.name: [n.family for n in r.licences] for r in rows if r.licences}
    assert found == {k: [k] for k in texts if k}
    notice = next(r.licences[0] for r in rows if r.name == "mit")
    assert texts["mit"].encode()[notice.start : notice.end].decode().startswith("Permission is hereby granted") and notice.end > 100


def test_versions_of_each_family_are_found(spark):
    texts = {
        "SPDX-License-Identifier: GPL-3.0-only": "gpl", "// SPDX-License-Identifier: GPL-2.0": "gpl", "SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
        "SPDX-License-Identifier: BSD-2-Clause": "bsd", "SPDX-License-Identifier: Apache-2.0": "apache", "SPDX-License-Identifier: MPL-1.1": "mpl", "SPDX-License-Identifier: MIT": "mit",
        "Licensed under CC BY-SA 3.0.": "cc-by-sa", "Licensed under CC BY 2.0.": "cc-by", "Licensed under CC BY-NC 2.5.": "cc-by-nc", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "cc-by", "This work is licensed under the GNU General Public License, version 2.": "gpl",
    }
    plain = [(None, f"a line about software {i}, version 2.0\nand the terms of its use", "") for i in range(50)]
    rows = licences.find_licences(spark.createDataFrame([*((i, t, "") for i, t in enumerate(texts)), *plain], ROWS)).collect()
    assert {r.text: [n.family for n in r.licences] for r in rows if r.licences} == {t: [family] for t, family in texts.items()}


def test_every_notice_of_the_given_documents_is_found(spark, data_root):
    found = licences.find_licences(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    named = {"mit": "Released under the MIT License.", "gpl": "GNU General Public License, version 3.", "apache": "Apache License, Version 2.0.", "cc-by-nc": "CC BY-NC 4.0."}
    for row in found.collect():
        assert {n.family for n in row.licences} - {"proprietary"} == {f for f, notice in named.items() if notice in (row.text or "")}


def test_an_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], ROWS)).collect() == []
