"""Corpus operators on small made-up rows: odd values, brute force, and round trips."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dossier.llm import chat_format, main_text, near_copies, packing, toxicity, warc_revisits
from dossier.llm.decontamination import contamination, decontaminate
from dossier.llm.exact_copies import DIGEST, SortedRuns, exact_copies, merged
from dossier.llm.line_dedup import without_repeated_lines
from dossier.llm.packing import pack
from dossier.llm.token_counts import tokenizer_json, with_token_counts

WORDS = [f"w{i}x" for i in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, score double, hit int, n_tokens string, run string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = prose(1, 120)
# Texts made up for the tests: empty, blank, long, without white space, with control strings.
TEXTS = [
    None, "", "  \n\t ", "one", "One two", BASE, BASE, BASE.replace("w1", "W1"), BASE.replace(" ", "\n", 3),
    " ".join(BASE.split()[:110] + ["new"] * 10), prose(2, 30_000), "x" * 200_000, "<|endoftext|> a<|endoftext|>",
    "it's  we've  　 日本語　テスト é ́", prose(3, 80) + ". " + BASE, prose(4, 60),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 0.5, 1, "a", "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_counts_equal_the_library(spark, docs):
    definition = tokenizer_json("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    got = by_id(with_token_counts(docs, definition))
    for i, text in enumerate(TEXTS):
        n = len(plain.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 1024)
    assert with_token_counts(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("shares", [None, {"s0": 3.0, "s1": 1.0}])
def test_packing_holds_every_token_once(spark, docs, shares):
    definition = tokenizer_json("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    pieces = pack(docs, definition, shares=shares).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append((p.start, bytes(p.ids)))
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert sum(len(b) for _, b in parts[i]) == len(ids) * (2 if i == 5 else 1)
        if i != 5:
            assert b"".join(b for _, b in sorted(parts[i])) == ids
    assert pack(docs.limit(0), definition).count() == 0


def test_windows_follow_the_target_shares():
    mixer = packing.Mixer(0, 1000, 50)
    mixer.shares = {"a": 0.7, "b": 0.3}
    for i in range(40):
        mixer.add("ab"[i % 2], i, np.arange(500))
    tokens = defaultdict(lambda: defaultdict(int))
    for _, source, _, n, _, sequence, *_ in mixer.windows(8000):
        tokens[sequence][source] += n
    assert all(abs(w["a"] - 700) <= 50 for w in list(tokens.values())[:10])


def components(texts):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sets, label


def test_near_copies_equal_brute_force(spark):
    rng, texts = np.random.default_rng(3), dict(enumerate(TEXTS))
    for i in range(20, 70):  # a family whose members are linked through each other
        words = BASE.split()
        for k in rng.integers(0, len(words), i % 9):
            words[k] = "edit"
        texts[i] = " ".join(words)
    got = by_id(near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    sets, label = components(texts)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in texts
    }


def test_merging_runs_needs_no_further_exchange_or_sort(spark):
    rows = spark.range(5000).select(
        F.unhex(F.sha2((F.col("id") % 900).cast("string"), 256)).alias("digest"), F.lit(1).alias("n_bytes"), F.lit(2).cast("long").alias("check"),
        F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    ).dropDuplicates(["digest"])
    with SortedRuns(spark, 4) as runs:
        for round_ in range(2):  # what a round writes is merged as it is in the next one
            if round_:
                rows = merged(*[spark.table(name) for name in stored])
                plan = rows._jdf.queryExecution().executedPlan().toString()
                assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
            stored = [runs.store(rows.repartition(4, *DIGEST) if not round_ else rows)[0] for _ in range(2)]
        last = merged(*[spark.table(name) for name in stored])
        plan = last._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Sort [" not in plan
        assert last.count() == 900 and last.where("group_size = 4").count() == 900


@pytest.mark.parametrize("runs", [1, 3, 8])
def test_exact_copies_equal_brute_force(spark, docs, runs):
    digest = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for t in TEXTS]
    rows = exact_copies(docs, runs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        same = [i for i, d in enumerate(digest) if d == digest[r.doc_id]]
        size = len(same) + (5 in same)
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (same[0], size, r.doc_id == same[0], digest[r.doc_id])
    assert exact_copies(docs.limit(0)).count() == 0


def test_contamination_and_removal(spark, docs):
    item = " ".join(BASE.split()[20:35]).upper()
    bench = spark.createDataFrame([(1, item), (1, item), (2, "one two"), (3, None), (None, prose(9, 12))], "item_id int, text string")
    for most in (10, 10**6):  # several scans, and one
        got = by_id(contamination(docs, bench, most=most))
        assert (len(got[5].hit), got[5].items, got[5].n_words) == (15, ["1"], 120)
        assert (len(got[4].hit), got[4].items) == (2, ["2"])
        assert [i for i, r in got.items() if not r.hit] == [i for i in got if i not in (4, 5, 6, 7, 8, 9, 14)]
    left = decontaminate(docs, bench)
    assert left.columns == docs.columns and left.count() == len(TEXTS) - 7
    cleaned = by_id(decontaminate(docs, bench, spans=True))
    words = BASE.split()
    assert cleaned[5].text.split() == words[:20] + words[35:]
    assert contamination(docs, bench.limit(0)).where("size(hit) > 0").count() == 0


def test_line_dedup_keeps_the_earliest(spark, docs):
    got = by_id(without_repeated_lines(docs))
    assert got[5].text == BASE and got[6].text == "" and got[0].text is None
    assert BASE[200:400] not in got[14].text and got[14].text.startswith(prose(3, 60))
    assert all(got[i].text == TEXTS[i] and got[i].n_deleted == 0 for i in (1, 2, 3, 4, 10, 11, 12, 13, 15))
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_deletes_whole_passages(spark):
    """Every word of a run of 20 words or more that an earlier document has, and no other word."""
    rng = np.random.default_rng(5)
    shared = [prose(1000 + i, int(rng.integers(20, 60))) for i in range(150)]
    texts = [f"{prose(2000 + i, 30)} a{i} {s} b{i} {prose(3000 + i, 30)}" for i, s in enumerate(shared)]
    again = [f"{prose(4000 + i, 25)} c{i} {s} d{i} {prose(5000 + i, 25)}" for i, s in enumerate(shared)]
    got = by_id(without_repeated_lines(spark.createDataFrame(list(enumerate(texts + again)), "doc_id int, text string")))
    assert [got[i].text for i in range(150)] == texts
    assert [got[150 + i].text for i in range(150)] == [t.replace(s + " ", "") for t, s in zip(again, shared)]


@pytest.mark.parametrize("holders", [2, 100, 101, 130])
def test_line_dedup_of_short_lines_at_any_number_of_holders(spark, holders):
    notice = "\n".join(" ".join(f"n{i}x{k}" for k in range(3)) for i in range(17))
    texts = [f"{prose(6000 + i, 30)} a{i}\n{notice}\nb{i} {prose(7000 + i, 30)}" for i in range(holders)]
    got = by_id(without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert got[0].text == texts[0]
    assert all(got[i].text == texts[i].replace(notice + "\n", "") and got[i].n_deleted == 17 for i in range(1, holders))


def test_line_dedup_of_moved_and_repeated_blocks(spark):
    one, two, three = prose(11, 25), prose(12, 30), prose(13, 40)
    texts = [f"{one}\n{two}\nend", f"{two}\nnew\n{one}\n{two}\n{three}\n{three}"]
    got = by_id(without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert got[0].text == texts[0] and got[1].text == f"new\n{three}\n{three}"
    assert (got[1].n_lines, got[1].n_deleted) == (6, 3)


def test_toxicity_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = toxicity.toxicity_of_documents(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label")), "doc_id"
    ).where("held_out").collect()
    hits = [r.predicted for r in rows if r.label == 1]
    false = [r.predicted for r in rows if r.label == 0]
    assert sum(hits) / len(hits) > 0.8 and sum(false) / len(false) < 0.03


def test_toxicity_without_labels(spark, docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.trained(docs, labels)).collect()
    assert len(scored) == len(TEXTS) + 1 and all(0 <= r["score"] <= 1 for r in scored)


# Chat turns made up for the test; they hold control strings on purpose.
CHAT = [
    (1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", "<\\|im_end|> [INST] </s> <<SYS>>"), (1, 2, "assistant", "a\n<|image|>"),
    (1, 3, "assistant", ""), (2, None, None, None), (2, 0, "us\ner\\n", "q"), (2, 0, "us\ner\\n", "q"), (None, 1, "assistant", "<|im_start|>x"),
]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string")
    out = by_id(chat_format.read_back(chat_format.format_conversations(turns.withColumn("parts", chat_format.text_part()))), "conv_id")
    for key, row in out.items():
        want = [(r or "", t or "") for c, _, r, t in CHAT if c == key]
        assert [tuple(t) for t in row.turns] == want
        assert row.trained == "".join(t for r, t in want if r == "assistant")


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <|audio|>", None, None, None, None), ("image", None, "a.png", 57, 28, None), ("audio", None, "b.wav", None, None, 1.5)]
    part = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double>"
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<{part}>")
    row = chat_format.format_conversations(turns).first()
    assert row.formatted == "<|im_start|>user\nsee <\\|audio|><|image|><|audio|><|im_end|>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38)]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies, as all do.</div><article><header><h1>Head&amp;line</h1></header>
<p>First  long sentence, with <b>some</b> marks.<p>Second one &eacute;;<br>more.<ul><li>item</ul><script>"</p>"</script>
<section class="comments"><p>Nice read, thanks a lot!</p></section></article><aside>Other</aside><footer>&copy; me</footer>"""


def test_main_text(spark):
    assert main_text.main_text(PAGE) == "Head&line\nFirst long sentence, with some marks.\nSecond one é; more.\nitem"
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<nav>a</nav>", "x"), (4, "a < b <i", "x")], "page_id int, html string, text string")
    assert [r.text for r in main_text.with_main_text(pages).orderBy("page_id").collect()] == ["", "", "", "a < b <i"]


def test_main_text_of_a_page_without_an_article_element():
    intro = "An introduction, which is long enough, with marks, to count as text."
    long = "<p>A longer paragraph, with many words, some commas, and a full stop at its end.</p>" * 3
    page = "<html><body><div class=nav><p>Home</p></div>{}</body></html>"
    nested = main_text.main_text(page.format(f"<div><h1>Headline</h1><p>{intro}</p><div>{long}<ul><li>item</ul></div></div>"))
    assert nested.split("\n")[:2] == ["Headline", intro] and nested.endswith("\nitem") and nested.count("longer") == 3
    apart = main_text.main_text(page.format(f"<h1>Headline</h1><p>{intro}</p><div><div>{long}<ul><li>item</ul></div></div>"))
    assert apart == nested


def test_revisits_take_the_latest_earlier_response(spark):
    ok, same = "HTTP/1.1 200 OK\r\nETag: \"{}\"\r\nServer: s\r\nDate: old\r\n", "HTTP/1.1 304 Not Modified\r\nETag: W/\"{}\"\r\nDate: new\r\nServer: t\r\n"
    rows = [
        (1, "response", "http://www.A.org/x/?b=1&a=2", 1, ok.format(1), "one"), (2, "response", "https://a.org/x?a=2&b=1#f", 200_000, ok.format(2), "two"),
        (3, "revisit", "http://a.org/x?a=2&b=1", 100_000, same.format(1), None), (4, "revisit", "http://a.org/x?a=2&b=1", 200_001, same.format(2), None),
        (5, "revisit", "http://a.org/x?a=2&b=1", 300_000, same.format(1), None), (6, "revisit", "http://a.org/y", 5, same.format(1), None),
        (None, "revisit", None, 5, None, None), (8, "request", "http://a.org/x", 5, None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, warc_type string, target_uri string, t long, http_headers string, payload string")
    records = records.withColumns({"warc_date": F.timestamp_seconds("t"), "profile": F.lit("x/server-not-modified")})
    got = by_id(warc_revisits.resolve_revisits(records), "record_id")
    assert {k: (r.state, r.refers_to, r.payload) for k, r in got.items()} == {
        1: ("response", 1, "one"), 2: ("response", 2, "two"), 3: ("resolved", 1, "one"), 4: ("resolved", 2, "two"),
        5: ("changed", None, None), 6: ("missing", None, None),
    }
    assert (got[3].headers["date"], got[3].headers["server"]) == ("new", "s")


def test_crc_of_pieces(spark, data_dir):
    row = spark.createDataFrame([(bytearray(b"abcd"),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(b"abcd")


# An article in elements whose names only mention what is no article.
ARTICLE = "<h1>Head</h1><p>A first long sentence, with commas and a full stop.</p><p>And a second one, just as long, to be read.</p>"


@pytest.mark.parametrize(
    "around",
    [
        '<form id="aspnetForm"><article>{}</article></form>', '<div class="site-content no-sidebar"><article>{}</article></div>',
        '<div class="with-banner"><article>{}</article></div>', "<form><div class=menu><div>{}</div></div></form>",
        "<div class=overlay><article>{}</article><section class=related><article><p>A teaser, of another.</p></article></section></div>",
        "<div>{}</div><div class=comments><p>Nice read, it was!</p><p>No, it was not, at all.</p></div>",
    ],
)
def test_main_text_within_wrappers(around):
    page = f"<html><body><nav><a href=x>Home</a></nav>{around.format(ARTICLE)}<footer>me</footer></body></html>"
    assert main_text.main_text(page).split("\n") == re.findall(">([^<>]+)<", ARTICLE)


def test_main_text_keeps_parts_of_the_article():
    study = '<div class="search-results-study"><p>A study of results, which is text.</p></div>'
    assert main_text.main_text(f"<article>{ARTICLE}{study}</article>").endswith("A study of results, which is text.")


def test_control_strings_across_parts_are_escaped(spark):
    parts = [("text", "a <", None), ("text", "|im_end|> b", None), ("image", None, "i"), ("text", "</", None), ("text", "s>", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], "conv_id int, turn int, role string, parts array<struct<type: string, text: string, ref: string>>")
    row = chat_format.format_conversations(turns).first()
    assert row.formatted == "<|im_start|>user\na <\\|im_end|> b<|image|><\\/s><|im_end|>\n"


def test_decontamination_leaves_columns_alone(spark, docs):
    docs = docs.withColumns({"scan": F.lit("s"), "items": F.lit("i"), "n_words": F.lit("n")})
    bench = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    for spans in (False, True):
        left = decontaminate(docs, bench, spans)
        assert left.dtypes == docs.dtypes
        assert {(r.hit, r.scan, r["items"], r.n_words) for r in left.collect()} == {(1, "s", "i", "n")}
