"""The corpus operators against plain versions, on small rows with odd cases."""

import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.conftest import spark
from vitrine.llm import fingerprints, language, merge_rounds, neighbours, packing, personal_data, quotations, similarity, token_files, toxicity
from vitrine.llm.byte_tokens import ByteEncoder, tokenizer_file

ODD = ["", None, "  a   b \n\n c\t d ", "it's a 'stop  test\n \n x", "é \n b   c", "<|endoftext|>  hi", "\n", "aaaa " * 30, "日本語 。x", "a  \n b", "İ ΑΣ ﬁ 12½", "x\x1cy"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa"]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 30, 60, 200, 3000)]
    near = [t.replace("zeta", "Zeta", 1) + " end" for t in base]
    rows = [(i, t, 1) for i, t in enumerate([*ODD, *base, *near, *base])]
    return spark.createDataFrame(rows, "doc_id long, text string, length int")


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_ids_equal_the_library():
    for own, name in ((ByteEncoder(tokenizer_file()), "byte_bpe_50k.json"), (merge_rounds.WordBpe(tokenizer_file("word_bpe_49k.json")), "word_bpe_49k.json")):
        library = Tokenizer.from_file(tokenizer_file(name))
        ids, counts = own.encode(pa.array(ODD))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_token_files_keep_order_and_ids(docs, texts, spark, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_file())
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    library, start = Tokenizer.from_file(tokenizer_file()), 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        assert (found[doc_id]["start"], found[doc_id]["token_ids"]) == (start, ids)
        start += len(ids)


def test_packing_is_gapless_and_tight(docs, texts):
    rows = packing.pack_documents(docs).collect()
    library, ends = Tokenizer.from_file(tokenizer_file()), {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [0]
        assert zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()) == r["ids_crc32"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + 2


def test_similar_documents_equal_brute_force(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = similarity.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_personal_data_equals_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(5)
    for _ in range(3000):  # made-up fragments for this test
        text = "".join(rng.choices(["1", "255", "300", ".", "@", "a", "-", " ", "+4", "é", "b.c"], k=20))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.find_spans(text) if s[1] < 2] == sorted(want)


def test_cues_announce_accounts_and_passwords():
    # All numbers and passwords are made up for this test.
    cases = {
        "account: 1234567890": ["1234567890"],
        "my account no. 1234 5678 90 at the bank": ["1234 5678 90"],
        "IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFF": ["DE89 3704 0044 0532 0130 00"],
        "IBAN DE89370400440532013000, thanks": ["DE89370400440532013000"],
        "IBAN: DE88 3704 0044 0532 0130 00": [],
        "password: Tr0ub4dor&3 works": ["Tr0ub4dor&3"],
        "password Tr0ub4dor&3": ["Tr0ub4dor&3"],
        '{"password": "open sesame", "n": 1}': ["open sesame"],
        'token = "1beb58b8af68854f0e01b4ad"': ["1beb58b8af68854f0e01b4ad"],
        "api_key=a1b2c3d4": ["a1b2c3d4"],
        "The password reset and the account of 2024; a token gesture, no secret: it is short.": [],
    }
    for text, want in cases.items():
        assert [text[a:b] for a, kind, b in personal_data.find_spans(text) if kind == 5] == want, text


def test_fingerprints_follow_the_next_document(docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts) and all(rows[i]["n_chars"] == len(t) for i, t in texts.items())
    prints = {}
    assert all(prints.setdefault(t, rows[i]["fingerprint"]) == rows[i]["fingerprint"] for i, t in texts.items())
    assert rows[16]["near_edited"] > 0.5


def test_neighbours_find_nearly_all(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {(q, int(i)) for q in range(0, 400, 20) for i in np.argsort(-(units @ units[q]))[1:6]}
    assert len(found & want) >= 0.9 * len(want) and len(found) == len(want)


def test_classifiers_learn_separable_texts():
    rng = random.Random(2)

    def say(words):
        return " ".join(rng.choices(words, k=40))

    a, b = ["house", "garden", "window", "street"], ["maison", "jardin", "fenêtre", "rue"]
    model = language.train([say(w) for _ in range(60) for w in (a, b)], ["en", "fr"] * 60)
    assert model.predict(pa.array([say(a), say(b), None, "12 !"]))[0] == ["en", "fr", "und", "und"]

    def varied():
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))

    rude = [f"{varied()} grumblefritz {varied()}" for _ in range(90)]  # an invented insult
    model = toxicity.train([*rude, *(varied() for _ in range(90))], [1] * 90 + [0] * 90)
    assert (model.scores(pa.array([f"you grumblefritz {varied()}", varied(), None])) >= 0.7).tolist() == [True, False, False]


def test_rare_insults_count():
    rng = random.Random(4)

    def word(size):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    def prose():
        return " ".join(word(6) for _ in range(40))

    insults = [word(11) for _ in range(100)]  # invented; each stands in 1% of the toxic texts
    rude = [f"{prose()} {w} {prose()}" for _ in range(9) for w in insults]
    model = toxicity.train([*rude, *(f"{prose()} {prose()}" for _ in rude)], [1] * len(rude) + [0] * len(rude))
    assert (model.scores(pa.array([f"{prose()} {w} {prose()}" for w in insults])) >= 0.7).mean() > 0.9
    assert (model.scores(pa.array([f"{prose()} {prose()}" for _ in insults])) >= 0.7).mean() < 0.1


def test_quotes_link_to_their_first_message(spark):
    rows = [(1, 0, "Shall we meet?"), (1, 1, "Yes.\nSomeone wrote:\n> shall we  meet"), (1, 2, "When?\n> Yes.\n> > Shall we meet?"), (None, 0, None)]
    mail = spark.createDataFrame([(c, t, "user", x) for c, t, x in rows], "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"]): (r["body"], r["reply_to"], r["n_linked"], r["quote_levels"]) for r in quotations.link_quotations(mail).collect()}
    assert found == {(None, 0): ("", None, 0, 0), (1, 0): ("Shall we meet?", None, 0, 0), (1, 1): ("Yes.", 0, 1, 1), (1, 2): ("When?", 1, 2, 2)}


def linked_mail(spark, texts):
    mail = spark.createDataFrame([(1, t, "user", x) for t, x in enumerate(texts)], "conv_id long, turn long, role string, text string")
    return quotations.link_quotations(mail).collect()


def test_wrapped_quotes_link(spark):
    # Made-up mail: a paragraph on one line, quoted over several.
    rows = linked_mail(spark, ["Hello\nWe could meet on Monday at the station and walk. Is that fine with all of you", "Yes.\n> Hello\n> We could meet on Monday at\n> the station and walk. Is that fine\n> with all of you"])
    assert [(r["reply_to"], r["n_quoted"], r["n_linked"]) for r in rows] == [(None, 0, 0), (0, 1, 1)]


def test_branches_are_read_one_after_the_other(spark):
    # Made-up mail: 1 and 2 answer 0, 3 and 5 answer 1, 4 answers 2; 6 starts anew.
    rows = linked_mail(spark, ["Root", "One\n> Root", "Two\n> Root", "Three\n> One", "Four\n> Two", "Five\n> One", "Six"])
    assert [(r["turn"], r["thread"], r["position"]) for r in rows] == [(0, 0, 0), (1, 0, 1), (3, 0, 2), (5, 0, 3), (2, 0, 4), (4, 0, 5), (6, 6, 0)]


def test_only_lines_above_a_quote_name_its_writer(spark):
    # Made-up mail.
    rows = linked_mail(spark, ["This is what she wrote:\nCome soon.", "Fine.\nAnn wrote:\n\n> This is what she wrote:\n> Come soon."])
    assert [(r["body"], r["reply_to"]) for r in rows] == [("This is what she wrote:\nCome soon.", None), ("Fine.\n", 0)]


def test_long_quotes_take_linear_time(spark):
    """Made-up mail: 30,000 different lines, quoted once."""
    lines = [f"line {i} of a long report" for i in range(30_000)]
    start = time.monotonic()
    rows = linked_mail(spark, ["\n".join(lines), "\n".join(["Read.", *(f"> {x}" for x in lines)])])
    assert [(r["reply_to"], r["n_linked"]) for r in rows] == [(None, 0), (0, 1)]
    assert time.monotonic() - start < 60


def test_no_language_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "some text", None)], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        found = language.identify(table, language.train_on(docs)).collect()
        assert all(r["lang_pred"] == "und" for r in found) and len(found) == table.count()
