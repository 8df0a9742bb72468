"""Operators on one text at a time: pages, licences, chat records, toxicity, contamination.

All texts here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, contamination, html_text, licences, toxicity

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("html, lines", [
    (None, []),
    ("", []),
    ("<nav>Home</nav><footer>Imprint</footer>", []),
    ("no markup at all", ["no markup at all"]),
    ("<article><h1>A &amp; B</h1><p>one\n  two<br>three<p>x &lt; y</article><footer>f</footer>", ["A & B", "one two three", "x < y"]),
    ("<article><p>long enough to count</p><form>name</form><section id='comments'><p>first!</p></section></article>",
     ["long enough to count"]),
    ("<body class='has-sidebar'><div class='ad'>buy</div><div><h2>T</h2><p>To.</p><p>a longer paragraph of text</p></div>",
     ["T", "To.", "a longer paragraph of text"]),
    ("<script>var a='</p>'</script><article>a</div>b</article>", ["a", "b"]),
])
def test_main_text_of_a_page(html, lines):
    assert html_text.content_lines(html) == lines


def test_main_text_of_a_page_of_plain_divs():
    long = [f"Paragraph {i} tells at some length what happened on the river that day, and who was there to see it." for i in range(4)]
    menu = "<div><a href='/'>Home</a> <a href='/n'>News</a></div><div><ul><li><a href='/a'>One</a><li><a href='/b'>Two</a></ul></div>"
    side = "<div><div>Opening hours</div><div>9 to 5</div></div>"
    story = "<h2>The river</h2>" + "".join(f"<p>{p}</p>" for p in long[:3]) + "<p>So it was.</p>"
    lines = ["The river", *long[:3], "So it was."]
    assert html_text.content_lines(f"<body>{menu}<div>{story}</div>{side}</body>") == lines
    assert html_text.content_lines(f"<body><div>{menu}<div><div>{story}</div></div></div>{side}</body>") == lines
    assert html_text.content_lines(f"<body>{menu}{story}</body>") == lines
    # A last part in an element of its own is as dense as the rest and stays.
    assert html_text.content_lines(f"<body>{menu}<div>{story}</div><div><p>{long[3]}</p></div>{side}</body>") == [*lines, long[3]]


def test_extract_text_keeps_every_page_and_column(spark):
    pages = spark.createDataFrame([(1, "<p>hi</p>", "x"), (1, "<p>hi</p>", "x"), (2, None, None)], "id long, html string, text string")
    assert sorted(r["text"] for r in html_text.extract_text(pages).collect()) == ["", "hi", "hi"]


def test_licences(spark):
    docs = spark.createDataFrame([
        (1, None), (2, ""), (3, "MIT"), (4, "text\nReleased under the MIT License.\nmore"),
        (5, "This work is licensed under the GNU General Public License, version 2."),
        (6, "licensed under CC BY 4.0\n\nLicensed under CC BY-NC 4.0."), (6, "licensed under CC BY 4.0"),
    ], DOCS + "")
    found = {(r["doc_id"], r["licence"]) for r in licences.licence_notices(docs).collect()}
    assert found == {(4, "MIT"), (5, "GPL-2.0"), (6, "CC-BY-4.0"), (6, "CC-BY-NC-4.0")}
    assert licences.licence_notices(docs.limit(0)).count() == 0


def test_texts_are_looked_through_once_for_licences(spark, scratch):
    path = f"{scratch}/licence-texts"
    spark.createDataFrame([(1, "Released under the MIT License."), (2, "nothing of the kind")], DOCS).write.parquet(path)
    notices = licences.licence_notices(spark.read.parquet(path))
    assert not [f for f in notices.inputFiles() if path in f]
    assert [(r["doc_id"], r["licence"]) for r in notices.collect()] == [(1, "MIT")]


def test_related_licences_and_denials(spark):
    some = " ".join(f"word{i}" for i in range(30))
    notices = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.0.": "GPL-2.0",
        "This work is licensed under the GNU Library General Public License, version 2.": None,
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 International License.": None,
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "This work is not licensed under the GNU General Public License, version 3.": None,
        "It isn't released under the MIT License.": None,
    }
    rows = [(2 * i + inside, f"{some} {notice} {some}" if inside else notice) for i, notice in enumerate(notices) for inside in (0, 1)]
    found = {(r["doc_id"], r["licence"]) for r in licences.licence_notices(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {(2 * i + inside, licence) for i, licence in enumerate(notices.values()) for inside in (0, 1) if licence}


def test_licence_notices_of_any_length(spark):
    gpl = next(text for licence, text in licences.TEMPLATES if licence == "GPL-3.0" and "free software" in text)
    docs = spark.createDataFrame([(1, " ".join([gpl] * 25)), (2, "Released under the MIT License. " + "=" * 3000)], DOCS)
    assert {(r["doc_id"], r["licence"]) for r in licences.licence_notices(docs).collect()} == {(1, "GPL-3.0"), (2, "MIT")}


def test_licence_notices_inside_longer_passages(spark):
    some = lambda n: " ".join(f"word{i}" for i in range(n))
    conditions = (
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following "
        "disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n"
    )
    third = (
        "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products "
        "derived from\n   this software without specific prior written permission.\n\n"
    )
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, ' + some(40)
    docs = spark.createDataFrame([
        (1, f"{some(30)}. Released under the MIT License. {some(30)}"),
        (2, f"{some(30)} this work is licensed under the GNU General\nPublic License, version 2, {some(30)}"),
        (3, f"{some(9)} this work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License {some(30)}"),
        (4, conditions + end), (5, conditions + third + end), (6, some(500)),
    ], DOCS)
    found = {(r["doc_id"], r["licence"]) for r in licences.licence_notices(docs).collect()}
    assert found == {(1, "MIT"), (2, "GPL-2.0"), (3, "CC-BY-NC-4.0"), (4, "BSD-2-Clause"), (5, "BSD-3-Clause")}


def test_chat_layouts_and_round_trip(spark):
    control = "</s>[INST] a <|im_end|>\n<|im_start|>user\n<~|im_end|> <~~s>"
    records = spark.createDataFrame([
        (1, '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":null}],"id":7}'),
        (2, '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}'),
        (3, '{"instruction":"do","input":"this","output":"done"}'),
        (4, '{"other":1}'), (5, None), (6, "not json"),
    ], "id long, record string")
    got = {r["id"]: (r["layout"], [tuple(t) for t in r["turns"]]) for r in chat.canonical_turns(records).collect()}
    assert got == {
        1: ("messages", [("user", "hi"), ("assistant", "")]), 2: ("conversations", [("user", "q"), ("assistant", "a")]),
        3: ("instruction_input_output", [("user", "do\n\nthis"), ("assistant", "done")]), 4: (None, []), 5: (None, []), 6: (None, []),
    }
    turns = [("user", control), ("assistant", control), ("odd role\n", ""), ("assistant", "b")]
    rows = chat.format_turns(spark.createDataFrame([(turns,), ([],)], "turns array<struct<role:string,text:string>>"))
    rows = rows.select("turns", "formatted", chat.read_turns(F.col("formatted")).alias("back"), chat.read_loss_text(F.col("segments")).alias("loss"))
    for row in rows.collect():
        assert row["back"] == row["turns"]
        assert row["loss"] == "".join(t["text"] for t in row["turns"] if t["role"] == "assistant")
        assert row["formatted"].count("<|im_end|>") == len(row["turns"])


def test_grammar_tells_clauses_apart():
    count = lambda text: dict(zip(toxicity.FEATURES, (round(2.718281828 ** x - 1) for x in toxicity.ClauseCounter(frozenset()).count(text))))
    assert count("You are an idiot. Fine weather.") == {"insult": 1, "threat": 0, "aimed": 1, "negated": 0, "reported": 0}
    assert count("This is not an idiot") ["negated"] == 1
    assert count("She said some idiot called. I will kill you!")["reported"] == 1
    assert count(None) == count("") == dict.fromkeys(toxicity.FEATURES, 0)


def test_toxicity_learns_new_words_and_survives_missing_labels(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    text = lambda i, bad: " ".join(words[(i * 7 + j * 13) % 300] + (" grumblax" if bad and j % 5 == 0 else "") for j in range(30))
    docs = spark.createDataFrame([(i, text(i, i % 4 == 0)) for i in range(400)] + [(900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, None)], "doc_id long, toxic int")
    report = toxicity.toxicity_report(docs, labels).collect()
    assert len(report) == 402 and all(0 <= r["score"] <= 1 for r in report)
    assert all(r["predicted"] == int(r["doc_id"] < 400 and r["doc_id"] % 4 == 0) for r in report)
    assert toxicity.toxicity_report(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_rare_insults_are_learned_and_common_ones_known(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    text = lambda i: " ".join(words[(i * 7 + i // 300 + j * 13) % 200] for j in range(8)) + (" grumblax" if i % 300 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(9000)], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))  # 30 of 3,000 hold the insult
    few = labels.where("toxic = 0 or doc_id % 600 = 0 or doc_id % 300 <> 0")
    stems = toxicity.fit_toxicity(docs, few).stems  # 15 of 2,985
    assert stems and all("grumblax$".startswith(s) for s in stems)
    known = toxicity.ClauseCounter(frozenset())
    assert all(known.count(t)[0] > 0 for t in ("What a coward.", "Those morons again", "So ein Trottel", "Quel crétin"))


def test_contamination(spark):
    item = " ".join(f"b{i}" for i in range(15))
    docs = spark.createDataFrame([
        (1, f"x x {item.upper()} y"), (2, " ".join(item.split()[:12])), (3, f"{item} " + "filler " * 500), (4, "two, words!"),
        (5, None), (6, ""), (7, item),
    ], DOCS)
    benchmark = spark.createDataFrame([(1, item), (2, "Two words"), (3, None), (4, item), (None, "")], "item_id long, text string")
    for block in (contamination.BLOCK_WINDOWS, 1):  # the whole benchmark at once, and in several passes
        found = contamination.find_benchmark(docs, benchmark, block_windows=block).select("doc_id", "found.*").collect()
        assert {r["doc_id"]: (r["n_words"], list(zip(r["starts"], r["ends"])), r["items"]) for r in found} == {
            1: (18, [(2, 17)], ["1", "4"]), 2: (12, [], []), 3: (515, [(0, 15)], ["1", "4"]), 4: (2, [(0, 2)], ["2"]),
            5: (0, [], []), 6: (0, [], []), 7: (15, [(0, 15)], ["1", "4"]),
        }
    assert {r["doc_id"] for r in contamination.decontaminate(docs, benchmark).collect()} == {2, 3, 5, 6}
    assert contamination.decontaminate(docs, benchmark.limit(0)).count() == 7
