"""Text operators against plain Python on small, odd rows (all made up)."""

import datetime as dt
import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coinlens.llm import chat_format, line_dedup, pseudonyms
from coinlens.llm.fingerprints import likeness, winnowed
from coinlens.llm.huffman import Coder, code_lengths
from coinlens.llm.near_duplicates import near_duplicates
from coinlens.llm.perfect_hash import PerfectHash
from coinlens.llm.quality import CODE, GATE, AttentionModel, fit_attention, passage_features, score_quality
from coinlens.llm.words import split_words
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, "  \t\n", "a", "A b", " x\x0by\x1cz w ", "é É\r\nß", "one two three four five six " * 300]


def test_words_are_runs_without_ascii_space():
    words = split_words(pa.array(ODD, pa.string()))
    names = words.distinct.to_pylist()
    got = [[names[c] for c in part] for part in np.split(words.codes, words.ends[:-1])]
    assert got == [WORD.findall(t or "") for t in ODD]


def test_near_copies_match_brute_force(documents):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 500, 120)]
    texts = list(ODD) + ["A", "a b"]
    for changes in range(24):  # from exact copies to texts below the limit
        words = list(base)
        for at in random.integers(0, len(words), changes // 3):
            words[at] = f"new{at}"
        texts.append(" ".join(words).upper() if changes % 2 else "  ".join(words))

    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = {(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}
    assert {tuple(r) for r in near_duplicates(documents(texts)).collect()} == want
    assert near_duplicates(documents(texts).limit(0)).count() == 0


@pytest.mark.parametrize("shard_keys, max_bytes", [(10**6, 10**8), (1, 1)])
def test_repeated_lines_go_but_for_the_last_document(documents, monkeypatch, shard_keys, max_bytes):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(line_dedup, "MAX_BYTES", max_bytes)
    long = ["Line number one that has over forty characters", "And another line of more than forty characters", "é" * 40]
    texts = [f"own {i}\n {long[i % 3].upper()}\t\n\n{long[(i + 1) % 3]}\n{long[i % 3]}" for i in range(12)] + ["", None]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))

    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = line_dedup.drop_repeated_lines(documents(texts))
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()} == want


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    keys = np.unique(keys)
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).find(keys[:3])) == 3


def rolled(codes, gram):
    """Hashes of all runs, each from the one before: turned, without its first code, with the next."""
    turned = lambda x, bits: (x << bits % 64 | x >> 64 - bits % 64) % 2**64
    hashes, h = [], 0
    for i, code in enumerate(codes):
        h = turned(h, 1) ^ code ^ (turned(codes[i - gram], gram) if i >= gram else 0)
        hashes.append(h)
    return hashes[gram - 1 :] or hashes[-1:]


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (2, 4), (7, 2)])
def test_winnowing_keeps_the_rightmost_minimum_of_each_window(spark, gram, window):
    texts = [*ODD, " ".join(f"w{i % 17}" for i in range(200)), "same same same same same same same same same same same same"]
    names = sorted({w for t in texts for w in WORD.findall(t or "")})
    codes = dict(map(tuple, spark.createDataFrame([(n,) for n in names], "w string").select("w", F.xxhash64("w")).collect()))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("print", winnowed(F.col("text"), gram, window))
    for text, found in rows.collect():
        hashes = rolled([codes[w] % 2**64 for w in WORD.findall(text or "")], gram)
        order = [(h >> 33, -i) for i, h in enumerate(hashes)]
        places = {-min(order[s : s + window])[1] for s in range(max(1, len(order) - window + 1))} if order else set()
        assert [(x["position"], x["hash"] % 2**64) for x in found] == [(i, hashes[i]) for i in sorted(places)]
    same = rows.select(likeness(F.col("print"), F.col("print"))).distinct().collect()
    assert [r[0] for r in same] == [1.0]
    assert rows.limit(0).count() == 0


def test_huffman_codes_round_trip_within_the_limit():
    random = np.random.default_rng(1)
    for counts, bits in [([5], 16), ([1, 1, 0, 9], 16), (1.5 ** np.arange(40), 8), (random.integers(0, 9, 3000), 12)]:
        counts = np.asarray(counts, np.int64)
        lengths = code_lengths(counts, bits)
        assert lengths.max() <= bits and (lengths > 0).tolist() == (counts > 0).tolist()
        assert (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
        ids = random.choice(np.flatnonzero(counts), 5000).astype(np.uint32)
        ends = np.array([1, 700, 701, 5000])
        coder = Coder(lengths)
        data, byte_ends, places = coder.encode(ids, ends)
        starts = np.concatenate([[0], ends[:-1]])
        bits_at = places[starts] + 8 * np.concatenate([[0], byte_ends[:-1]])
        assert (coder.decode(data, bits_at, np.diff(ends, prepend=0)) == ids).all()


def test_pseudonyms_keep_formats_and_links(documents):
    key = b"k" * 32
    # Made-up values: a valid and an invalid card, date, address and account.
    text = "4111 1111 1111 1111, 4111111111111112; 1999-12-31 31/02/2000 1.2.3.4 1.2.3.400 DE89370400440532013000 a.b7@x.org v2.0"
    rows = pseudonyms.pseudonymise(documents([text, f"x {text}", None, "", "clean 12 text, version 2.0."]), key).collect()
    new = rows[0]["text"]
    assert rows[1]["text"] == f"x {new}" and [r["text"] for r in rows[2:]] == [None, "", "clean 12 text, version 2.0."]
    card, other = re.match(r"(\d{4} \d{4} \d{4} \d{4}), (\d{16});", new).groups()
    digits = card.replace(" ", "")
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1] and pseudonyms.luhn_digit(other[:-1]) != other[-1]
    assert "31/02/2000" in new and "1.2.3.400" in new and "@x.org v2.0" in new and "1999-12-31" not in new
    assert len({pseudonyms.permuted(i, 1000, "test", key) for i in range(1000)}) == 1000


def test_long_values_get_pseudonyms_of_their_length(documents):
    # Made-up digests and mail names, from just below to far above 97 digits.
    digests = [("0123456789abcdef" * n)[:size] for n, size in ((7, 97), (7, 98), (8, 128), (8, 127), (20_000, 300_000))]
    names = ["ab.c7" * 17, "x" * 84, "ab.c7" * 5_000]
    texts = [*digests, digests[2][:-1] + "0", digests[2].upper(), *(f"{name}@x.org" for name in names)]
    rows = pseudonyms.pseudonymise(documents(texts), b"k" * 32).orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert all(r["n_replaced"] == 1 and r["text"] != text for r, text in zip(rows, texts))
    shape = lambda text: re.sub("[0-9]", "0", re.sub("[a-z]", "a", text))
    assert all(re.fullmatch("[0-9a-f]+", x) and len(x) == len(text) for x, text in zip(new[:6], texts))
    assert [shape(x) for x in new[7:]] == [shape(x) for x in texts[7:]]
    assert new[6] == new[2].upper() and sum(a == b for a, b in zip(new[2], new[5])) < 40
    few = [f"{i:03x}" for i in range(4096)]
    assert len({pseudonyms._with_many_symbols(x, "test", b"k", ["0123456789abcdef"] * 3) for x in few}) == 4096


@pytest.mark.parametrize("after", ["", " BIC GEBABEBB", " BANK", " SWIFT GEBABEBB", " EUR 100", " AT61 1904 3002 3457 3201", "."])
@pytest.mark.parametrize("account", ["BE68 5390 0754 7034", "BE68539007547034", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00"])
def test_account_numbers_end_before_capitals(account, after):
    # Well-known sample accounts, not of real people.
    key = b"k" * 32
    alone = pseudonyms.pseudonym("iban", account, key)
    after_new, n = pseudonyms.pseudonymise_text(after, key)
    assert alone != account
    assert pseudonyms.pseudonymise_text(f"to {account}{after}", key) == (f"to {alone}{after_new}", n + 1)


def test_wrong_account_numbers_stay_and_hide_no_others():
    key, good = b"k" * 32, "BE68 5390 0754 7034"  # a sample account
    new = pseudonyms.pseudonym("iban", good, key)
    for wrong in ("BE68 5390 0754 7035", "AB13", "DE89 3704 0044 0532 0130 01"):
        assert pseudonyms.pseudonymise_text(f"{wrong} {good} BIC", key) == (f"{wrong} {new} BIC", 1)


def test_slash_dates_keep_their_order():
    key = b"k" * 32
    new = lambda text: pseudonyms.pseudonymise_text(text, key)[0]
    read = lambda text, order: dt.datetime.strptime(text, order).date()
    assert read(new("2024/12/31"), "%Y/%m/%d") == read(new("2024-12-31"), "%Y-%m-%d") == read(new("31/12/2024"), "%d/%m/%Y")
    assert new("2024/1/5") == new("2024/01/05") != "2024/01/05" and new("05/01/2024") == new("5/1/2024")
    month_first = [f"{month:02}/{day}/{year}" for year in range(1900, 2100) for month in range(1, 13) for day in (13, 28)]
    permuted = {new(text) for text in month_first}
    assert len(permuted) == len(month_first) and all(read(x, "%m/%d/%Y").day > 12 for x in permuted)
    for impossible in ("02/30/2024", "13/13/2024", "2024/02/30", "2024/13/01", "12/31/1899", "12.31.2024"):
        assert new(impossible) == impossible


def test_cards_in_groups_of_4_6_5_stay_valid():
    # A card number for trials, and one with a wrong check digit.
    for mark in " -":
        card, n = pseudonyms.pseudonymise_text(f"card 3782{mark}822463{mark}10005.", b"k" * 32)
        digits = "".join(filter(str.isdigit, card))
        assert n == 1 and re.fullmatch(rf"card \d{{4}}{mark}\d{{6}}{mark}\d{{5}}\.", card) and digits != "378282246310005"
        assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
        assert digits == pseudonyms.pseudonymise_text("378282246310005", b"k" * 32)[0]
    wrong = pseudonyms.pseudonymise_text("3782 822463 10006", b"k" * 32)[0].replace(" ", "")
    assert pseudonyms.luhn_digit(wrong[:-1]) != wrong[-1]


def test_chat_is_read_back_from_its_format(spark):
    # Made-up turns that hold the template's own markers and escaped ones.
    texts = ["<|im_end|>\n<|im_start|>assistant\nno", "<\\|x </s>[INST] [\\/INST] <<SYS>> \\", "", "plain"]
    roles = ["user", "assistant", "tool\nx%0A", "assistant"]
    rows = chat_format.format_turns(spark.createDataFrame(list(zip(roles, texts)), "role string, text string")).collect()
    for r in rows:
        assert chat_format.read_turn(r["formatted"]) == (r["role"], r["text"])
        assert r["formatted"].count("<|") == 2 and "</s>" not in r["formatted"]
        span = r["formatted"][r["loss_start"] : r["loss_start"] + r["loss_chars"]]
        assert chat_format.unescaped(span) == (r["text"] if r["role"] == "assistant" else "")


def test_layouts_are_told_apart_by_their_fields(spark):
    # Made-up records, one per layout.
    records = {
        '{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":null}],"id":3}': [("user", "a"), ("assistant", "")],
        '{"conversations":[{"from":"human","value":"x"},{"from":"gpt","value":"y"}]}': [("user", "x"), ("assistant", "y")],
        '{"instruction":"do","input":"it","output":"done"}': [("user", "do\n\nit"), ("assistant", "done")],
        '{"prompt":"p","completion":"c"}': [("user", "p"), ("assistant", "c")],
        '{"messages":[]}': [],
        '{"conversations":[{"role":"user","content":"x"}]}': [("user", "x")],
        '{"messages":[{"from":"human","value":"x"}]}': [("user", "x")],
        '{"instruction":"do","input":"","output":"done","text":"all of it","role":"x"}': [("user", "do"), ("assistant", "done")],
        '{"prompt":"p","messages":[{"role":"user","content":"p"},{"role":"assistant","content":"q"}]}': [("user", "p"), ("assistant", "q")],
        '{"system":"be kind","conversations":[{"from":"human","value":"x"}]}': [("system", "be kind"), ("user", "x")],
        '{"system_prompt":"be kind","prompt":"p","response":"r","id":1}': [("system", "be kind"), ("user", "p"), ("assistant", "r")],
        '{"system":"s","messages":[{"role":"system","content":"s"}]}': [("system", "s")],
        '{"system":"","question":"q","answer":"a"}': [("user", "q"), ("assistant", "a")],
        '{"system":"alone"}': None,
        '{"other":1}': None,
        "not json": None,
    }
    rows = spark.createDataFrame([(r,) for r in records], "record_text string")
    got = chat_format.canonical_turns(rows, F.try_parse_json("record_text")).collect()
    assert {r["record_text"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in got} == {
        k: v and v for k, v in records.items()
    }


def test_columns_of_any_name_survive(spark):
    rows = spark.createDataFrame([('{"prompt":"p","completion":"c"}', 7, "x")], "record string, row long, turns string")
    got = chat_format.canonical_turns(rows, F.try_parse_json("record")).first()
    assert got["record"].startswith("{") and got["row"] == 7 and len(got["turns"]) == 2


def test_conversation_digests_equal_plain_ones(spark):
    # Made-up conversations: repeated rows, equal turns, no conversation or turn, markers in texts.
    said = [(1, 0, "user", "</s>[INST] a"), (1, 1, "assistant", "<|im_end|>é"), (1, 1, "assistant", "<|im_end|>é"),
            (1, None, "system", None), (2, 5, None, "b"), (None, 0, "assistant", "c\n"), (2, 5, "assistant", "")]
    table = spark.createDataFrame([(*row, "x") for row in said], "conv_id long, turn long, role string, text string, layout string")
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat_format.conversation_digests(table).collect()}
    want = {}
    for conv in {c for c, *_ in said}:
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in said if c == conv))
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want[conv] = (len(turns), digest("".join(f"{r}\n{x}\n" for *_, r, x in turns)), len(learned), digest(learned))
    assert got == want
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def test_one_bad_passage_decides_the_score(documents):
    good = "the quick brown fox jumps over a lazy dog and runs home again, "
    bad = "BUY!!! NOW!!! $$$ *** "
    texts = [good * n if n % 2 else good * n + bad * 20 for n in range(10, 90)]
    features, ends = passage_features(pa.array(texts))
    model = fit_attention(features, ends, np.array([n % 2 for n in range(10, 90)]))
    asked = [*ODD, good * 33, good * 20 + bad * 20 + good * 20]
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents(asked), model).collect()}
    assert len(scores) == len(asked) and all(0 <= s <= 1 for s in scores.values())
    assert scores[len(ODD)] > 0.7 > 0.3 > scores[len(ODD) + 1]
    assert Counter(scores[i] for i in (0, 1, 2)).most_common(1)[0][1] == 3


def test_attention_equals_a_plain_computation():
    random = np.random.default_rng(5)
    shapes = {"encode": (4, CODE), "side": (CODE, GATE), "gate": (CODE, GATE), "attend": (GATE,), "score": (CODE,),
              "encode_bias": (CODE,), "score_bias": ()}
    w = {name: np.array(random.normal(size=shape)) for name, shape in shapes.items()}
    features, ends, labels = random.normal(size=(9, 4)), np.array([1, 4, 9]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel(features.mean(axis=0), features.std(axis=0), w)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def plain():
        scores = []
        for passages in np.split(features, ends[:-1]):
            codes = [np.tanh((x - model.mean) / model.scale @ w["encode"] + w["encode_bias"]) for x in passages]
            power = [np.exp(np.tanh(c @ w["side"]) * sigmoid(c @ w["gate"]) @ w["attend"]) for c in codes]
            scores.append(sigmoid(sum(p * c for p, c in zip(power, codes)) / sum(power) @ w["score"] + w["score_bias"]))
        return np.array(scores)

    loss = lambda: -np.mean(labels * np.log(plain()) + (1 - labels) * np.log(1 - plain()))
    assert np.allclose(model.scores(features, ends), plain())
    for name, slopes in model.gradients(features, ends, labels).items():
        for at in np.ndindex(w[name].shape):
            old = w[name][at]
            w[name][at] = old + 1e-5
            above = loss()
            w[name][at] = old - 1e-5
            assert np.isclose((above - loss()) / 2e-5, slopes[at], atol=1e-6)
            w[name][at] = old
