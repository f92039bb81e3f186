"""Every text operator against brute force, a round trip or held-out labels, on small odd rows and an empty table."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shipsync.llm import article_text, bpe_tree, chat_format, curve_packing, exact_copies, near_duplicates, prefix_forest, quality_model, queries, repeated_lines, token_counts
from shipsync.llm.byte_bpe import rank_file_encoding


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_tree_encoding_equals_encoding_in_one_go(ranks):
    encoding, rng = rank_file_encoding(ranks), random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "\t", "'s", "'", "re", "1", "½", "漢", "。", "\xa0", ".", " wor", "ld"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 90)))
        ids = bpe_tree.encode(encoding, text, leaf=rng.choice([2, 5, 17]))
        assert ids == encoding.encode_ordinary(text)
        assert bpe_tree.decode(encoding, ids, leaf=3) == text.encode()


def test_pieces_are_tokenised_as_inside_the_text(vocabulary):
    tokenizer, rng = Tokenizer.from_file(vocabulary), random.Random(6)
    special = token_counts.special_strings(vocabulary)
    parts = ["a", "É", "ß", " ", "  ", "\n", "\t", "'s", "'", "re", "1", "½", "漢", "。", ".", ",\"", "#", " wor", "ld", "×", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, [9] * (len(parts) - 1) + [1], k=rng.randint(0, 40)))
        pieces = [part for piece in token_counts._pieces(text, special) for part in token_counts._parts(piece, special)]
        assert [i for piece in pieces for i in tokenizer.encode(piece, add_special_tokens=False).ids] == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_round_trip(odd_docs, ranks):
    rows = bpe_tree.decode_documents(bpe_tree.encode_documents(odd_docs, ranks), ranks).collect()
    assert {r.id: bytes(r.decoded).decode() for r in rows} == texts_of(odd_docs)


def test_token_counts_and_packed_ids_equal_the_tokenizer(odd_docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts_of(odd_docs).items()}
    counts = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd_docs, vocabulary, frequent=5).collect()}
    assert counts == {i: (len(text.encode()), len(ids[i])) for i, text in texts_of(odd_docs).items()}

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in curve_packing.pack(odd_docs, vocabulary, end_id=1, length=64).collect():
        pieces[r.id].append(r)
        sequences[r.sequence_id].append(r)
    for i, own in ids.items():
        whole, at = np.array([*own, 1], "<u4"), 0
        for piece in sorted(pieces[i], key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(whole))
            assert piece.ids_crc32 == zlib.crc32(whole[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(whole)
    for sequence in sequences.values():
        at = 0
        for piece in sorted(sequence, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at.bit_count() == 1 and at <= 64


@pytest.mark.parametrize("digest", [exact_copies.digest_of, lambda chunk: hashlib.md5(chunk).digest()[:1]], ids=["strong", "clashing"])
def test_exact_copies(odd_docs, digest):
    groups = defaultdict(list)
    for i, text in texts_of(odd_docs).items():
        groups[text].append(i)
    want = {i: (max(same), len(same)) for same in groups.values() for i in same}
    assert {r.id: (r.keep_id, r.group_size) for r in exact_copies.exact_copies(odd_docs, digest=digest).collect()} == want


def test_repeated_lines(odd_docs):
    kept = {r.id: r.text for r in repeated_lines.drop_repeated_lines(odd_docs, min_docs=2).collect()}
    assert kept[9] == "x" * 50_000 and kept[10] == "own text\n\n" and kept[0] == "" and kept[6] == kept[7] == ""
    assert kept[11] == "a  b\n \n c"


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    # Made-up documents of few different lines, with other case, space at the ends, empty lines and copies inside a document.
    docs = {i: "\n".join(rng.choice(["", " ", "\tA ", "a", "É", "é", "b b", "B b\r", f"own {i}", f"own {rng.randrange(40)}"]) for _ in range(rng.randint(1, 12))) for i in range(60)}
    docs[60] = "\n".join(f"line {k // 2}" if k % 2 else "b b" for k in range(100_000))
    key = {line: line.strip(" \t\n\x0b\x0c\r").translate({65 + k: 97 + k for k in range(26)}) for text in docs.values() for line in text.split("\n")}
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in text.split("\n"):
            holders[key[line]].add(i)
    want = {}
    for i, text in docs.items():
        kept = [line for line in text.split("\n") if not key[line] or len(holders[key[line]]) < 10]
        want[i] = ("\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept))
    rows = repeated_lines.drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.id: (r.text, r.n_lines, r.n_dropped) for r in rows} == want


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    variants = []  # made-up near copies whose similarity lies around the threshold
    for i in range(120):
        words = [f"w{k}" for k in range(150)]
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        variants.append((100 + i, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(variants, "doc_id long, text string"))
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.findall("[^\x20\x09-\x0d]+", text.lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                if component[a] != component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    found = near_duplicates.near_duplicate_groups(docs, words=3, threshold=0.85).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_near_duplicates_within_shared_wording(spark):
    # Made-up sources of 120 documents that share 97 words each; only the two documents of a pair reach the threshold.
    docs = []
    for pair in range(600):
        shared = [f"source{pair // 60}word{k}" for k in range(97)] + [f"pair{pair}word{k}" for k in range(3)]
        docs += [(i, " ".join(shared + [f"own{i}word{k}" for k in range(12)])) for i in (2 * pair, 2 * pair + 1)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), words=1).collect()
    assert {r.id: r.component for r in found} == {i: i - i % 2 for i, _ in docs}


def test_near_duplicates_among_many_pages_of_a_template(spark, monkeypatch):
    # Made-up pages that share 70 of 100 words, which is below the threshold; every tenth has a near copy.
    docs = []
    for page in range(3000):
        own = [f"own{page - page % 10 if page % 10 < 2 else page}word{k}" for k in range(30)]
        docs.append((page, " ".join([f"template{k}" for k in range(70)] + own[:-2] + [f"end{page}", f"last{page}"])))
    want = {i: i - 1 if i % 10 == 1 else i for i, _ in docs}
    crossing, written = near_duplicates._crossing_blocks, []
    monkeypatch.setattr(near_duplicates, "_crossing_blocks", lambda *args: written.append(crossing(*args)) or written[-1])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), words=1).collect()
    assert {r.id: r.component for r in found} == want
    assert len(written) == 2 and sum(blocks.count() for blocks in written) < 20 * len(docs)


def test_similar_sets_share_a_rare_shingle(spark):
    # Made-up texts of 5 to 40 words, some common and some rare, with variants around the threshold.
    rng, docs = random.Random(5), []
    for _ in range(60):
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(5, 40))]
        for _ in range(4):
            docs.append((len(docs), " ".join(w if rng.random() > 0.08 else f"w{rng.randrange(900)}" for w in words)))
    sets = {i: set(text.split()) for i, text in docs}
    want = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    rows = near_duplicates.rare_nodes(spark.createDataFrame(docs, "id long, text string").withColumn("label", F.col("id")), 1, 0.8)
    nodes = {}
    for row in rows.collect():
        nodes.setdefault(row.node, set()).add(row.id)
    together = {(a, b) for ids in nodes.values() for a in ids for b in ids if a < b}
    assert len(want) > 50 and want <= together


def test_corpus_keeps_one_of_repeated_rows_and_other_texts_of_an_id(spark):
    # Made-up rows: a repeated one, and ids with two texts of which one is a copy or a near copy.
    words = [f"word{k}" for k in range(200)]
    long, near = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(1, "twice"), (1, "twice"), (2, "copy"), (2, "own text"), (3, "copy"), (4, long), (5, near), (5, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(map(tuple, once.collect())) == sorted({*rows} - {(2, "copy")})
    assert sorted(map(tuple, corpus_pipeline.without_near_copies(spark, once, "").collect())) == sorted({*rows} - {(2, "copy"), (5, near)})


def test_corpus_stages_on_odd_rows_and_columns_named_like_their_own(spark, sf001):
    words = " ".join(f"word{k}" for k in range(300))
    # Made-up rows: nulls, a blank and a repeated row, an id with two texts.
    rows = [(1, None), (2, ""), (3, " \n"), (4, words), (4, words), (5, words + " end"), (6, "a"), (6, "b")]
    for chosen in (rows, []):
        docs = spark.createDataFrame([(i, text, -i, "hash", "clash", "key") for i, text in chosen], "doc_id long, text string, repeated long, text_hash string, _text_hash string, row_key string")
        for name, stage in corpus_pipeline.STAGES[1:3]:
            kept = stage(spark, docs, sf001)
            assert kept.columns == docs.columns
            assert {(r.doc_id, r.repeated, r.text_hash, r.row_key) for r in kept.collect()} <= {(i, -i, "hash", "key") for i, _ in chosen}
            assert kept.count() == 6 * bool(chosen)
        assert corpus_pipeline.good_documents(spark, docs, sf001).columns == docs.columns


def test_conversations_come_back_unchanged(spark):
    # Made-up turns: ties, a null role, neighbours of one role, control strings.
    turns = [(1, 0, "user", "a<|im_end|>\\<|x"), (1, 1, "user", "[\\INST] <\\/s> <"), (1, 2, "assistant", "ok[INST]<"), (2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r[0]: [tuple(t) for t in r[1]] for r in rows.select("conv_id", chat_format.read_turns(rows["formatted"])).collect()}
    assert read == {1: [(r, t) for _, _, r, t in turns[:3]], 2: [("", ""), ("assistant", ""), ("assistant", "")]}


def test_article_text():
    page = """<body><header><h1>Site</h1></header><div class="menu"><a href=x>Home</a></div><article><h1>Title</h1><p>Long &amp; fine
      text<p>Ok.</p><div class="ad">Buy</div><p>More</article><div class=comments><p>I like it</div><footer>Foot"""
    assert article_text.main_text(page) == "Title\nLong & fine text\nOk.\nMore"
    assert article_text.main_text("") == article_text.main_text("<script>var t='<p>x</p>'") == ""


def test_article_inside_elements_that_look_like_furniture():
    story = "<p>" + "A long story. " * 20 + "</p>"
    text = ("A long story. " * 20).strip()
    for page in (
        f"<body><form action=x><div>{story}</div><input></form>",
        f'<div class="content-sidebar-wrap"><main>{story}</main><div class="sidebar">More</div></div>',
        f'<main><div class="layout has-sidebar"><article>{story}</article></div></main>',
        f'<div class="layout has-sidebar">{story}</div><div class="comments">{story * 3}</div>',
        f'<article>{story}</article><div class="comments"><article>I like it</article></div><form>Your name</form>',
    ):
        assert article_text.main_text(page) == text


def test_short_parts_beside_an_advert_stay():
    story = ("A long story. " * 20).strip()
    inner = f'<p>Opening.</p><div class="ad">Buy</div><p>{story}</p><aside>More</aside><p>{story}</p><div class="ad">Buy</div><p>The end.</p>'
    for page in (f"<body>{inner}</body>", f"<body><div><div>{inner}</div></div></body>"):
        assert article_text.main_text(page) == f"Opening.\n{story}\n{story}\nThe end."


def test_menus_and_notices_in_plain_markup_are_left_out():
    links = "".join(f"<li><a href=/{k}>Section {k}</a></li>" for k in range(5))
    story = ("A long story. " * 20).strip()
    page = f"<body><div>We use cookies here.</div><ul><li>Home</li>{links}</ul><div><h1>Title</h1><p>By me</p><p>{story}</p><ul>{links}</ul><p>The end.</p></div><div>{links}</div><div>All rights reserved.</div>"
    inside = "\n".join(f"Section {k}" for k in range(5))
    assert article_text.main_text(page) == f"Title\nBy me\n{story}\n{inside}\nThe end."
    assert article_text.main_text("<p>Short") == "Short"


def test_line_blocks_decide_inside_main():
    # Made-up pages: menus, teasers and "More stories" lie inside <main>, and nothing names them.
    links = "".join(f"<li><a href=/{k}>Section {k}</a></li>" for k in range(5))
    story = ("A long story. " * 20).strip()
    teasers = "<h2>More stories</h2>" + "<article><h3><a href=/x>Another story</a></h3><p>What it is about, in short.</p></article>" * 3
    assert article_text.main_text(f"<main><ul><li>Home</li>{links}</ul><h1>Title</h1><p>{story}</p>{teasers}</main>") == f"Title\n{story}"
    assert article_text.main_text(f"<main><ul>{links}</ul><article><h1><a href=/t>Title</a></h1><p>By me</p><p>{story}</p></article>{teasers}</main>") == f"Title\nBy me\n{story}"


def test_closing_paragraph_of_its_own_after_an_advert_stays():
    links = "".join(f"<li><a href=/{k}>Section {k}</a></li>" for k in range(5))
    story = ("A long story. " * 20).strip()
    page = f'<body><ul>{links}</ul><div><p>{story}</p></div><div class="ad">Buy</div><div><p>The closing words.</p></div><div class="comments">{story * 5}</div>'
    assert article_text.main_text(page) == f"{story}\nThe closing words."


def test_unclosed_elements_take_time_in_proportion():
    for part in ('<div class="ad">x', "<form>x", "<script>x", '<p title="x>', "<!--", "<article>some words ", "<a "):
        started = time.monotonic()
        article_text.main_text(part * 50_000)
        assert time.monotonic() - started < 20


class Blocks(HTMLParser):
    """The blocks of the only <article> of a well-formed page, as a plain parser reads them."""

    def __init__(self, page: str):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.blocks += [""] * (tag not in ("b", "i", "a", "em"))

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.blocks += [""] * (tag not in ("b", "i", "a", "em"))

    def handle_data(self, data):
        self.blocks[-1] += data if self.inside else ""


def test_sample_pages_equal_a_plain_parser_with_and_without_article_tags(spark, sf001):
    for page in spark.read.parquet(f"{sf001}/pages.parquet").where("html IS NOT NULL").collect():
        want = "\n".join(" ".join(block.split()) for block in Blocks(page.html).blocks if block.strip())
        assert article_text.main_text(page.html) == want
        assert article_text.main_text(page.html.replace("<article", "<div").replace("</article", "</div")) == want


def test_article_column_of_odd_and_no_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<nav>Home</nav>",), ("<p>Text",)], "html string")
    assert [r[0] for r in pages.select(article_text.article_text("html")).collect()] == ["", "", "", "Text"]
    assert pages.where("html = 'x'").select(article_text.article_text("html")).count() == 0


def test_quality_on_held_out_labels(spark, sf01):
    scored = queries.document_quality(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)


def test_nearest_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((600, 16)))]
    vectors += [(600 + i, vectors[0][1]) for i in range(9)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in prefix_forest.nearest(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.id)
    assert found[0] == [600, 601, 602, 603, 604] and not {700, 701, 702} & set(found)
    matrix = np.array([v for _, v in vectors[:609]])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    right = sum(len(set(np.lexsort((np.arange(609), -np.where(np.arange(609) == q, -9, (matrix @ matrix[q]).round(12))))[:5]) & set(ids)) for q, ids in found.items())
    assert right >= 0.9 * 5 * len(found)


def test_nearest_is_the_same_for_any_blocks_and_batches(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Made-up vectors of two lengths around a few centres, so that neighbours are near and lie in several blocks.
    centres = {size: rng.standard_normal((20, size)) for size in (8, 12)}
    rows = [(i, (centres[8 + i % 2 * 4][i % 20] + 0.01 * rng.standard_normal(8 + i % 2 * 4)).tolist()) for i in range(900)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    one_block = prefix_forest.nearest(table, table.where("vec_id % 50 < 2")).collect()
    monkeypatch.setattr(prefix_forest, "BLOCK", 100)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        several = prefix_forest.nearest(table, table.where("vec_id % 50 < 2")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert len(one_block) == 36 * 5 and len(several) == len(one_block)
    assert len({(r.query_id, r.id) for r in one_block} & {(r.query_id, r.id) for r in several}) >= 0.9 * len(one_block)
    assert prefix_forest.nearest(table.where("vec_id < 0"), table).count() == 0


def test_empty_tables(spark, odd_docs, vocabulary, ranks):
    empty = odd_docs.where("doc_id < 0")
    for out in (token_counts.count_tokens(empty, vocabulary), curve_packing.pack(empty, vocabulary), exact_copies.exact_copies(empty), repeated_lines.drop_repeated_lines(empty), near_duplicates.near_duplicate_groups(empty), bpe_tree.encode_documents(empty, ranks)):
        assert out.count() == 0
    assert quality_model.train(empty, spark.createDataFrame([], "doc_id long, quality int")).bias == 0
