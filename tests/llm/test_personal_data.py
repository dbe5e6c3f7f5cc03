"""Personal data: the exact patterns against plain regular expressions, the field on examples it hasn't seen."""

import hashlib
import re

import pyarrow as pa
import pytest

from dossier.llm import wordhash
from dossier.llm.personal_data import (
    KINDS, Words, examples, personal_data_of_documents, trained, with_personal_data, without_personal_data,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# All personal data here are made up for the test.
TEXTS = [
    None, "", " \n ", "@", "a@b", "no data here", "mail a.b@c.example.org, now", "é a@b.c%d@e.f @ x@@y.z @g.h",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 0001.02.3.255", "4539578763621486 and 4539-5787 6362-1487 and 4539 5787 6362 1486",
    "call +1 (555) 010-2030. or +44 20, +1234 or +123456789012345678", "4539578763621486 4539578763621486",
    "wörter " * 9000 + "x@y.example +49 30 5550 1234", "1" * 5000 + ".1.1.1", "+" * 300, "a" * 50_000, "5 " * 4000,
    "reach me on (555) 010-2030 tonight", "write to jo [at] mail.com please",
]


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def expected(text: str) -> list[tuple]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda f: (f[1], KINDS.index(f[0])))


@pytest.fixture(scope="module")
def field():
    return trained(examples())


def test_exact_finds_equal_the_patterns(spark, field):
    docs = spark.createDataFrame([(i % 17, t, "a") for i, t in enumerate(TEXTS)], "doc_id long, text string, personal_data string")
    rows = with_personal_data(docs, field).collect()
    assert len(rows) == len(TEXTS) and rows[0].asDict().keys() == {"doc_id", "text", "personal_data"}
    for row in rows:
        assert [(f.kind, f.start, f.end) for f in row.personal_data if f.exact] == expected(row.text or "")
    found = {r.text: [(r.text[f.start : f.end], f.kind) for f in r.personal_data if not f.exact] for r in rows}
    assert found["reach me on (555) 010-2030 tonight"] == [("(555) 010-2030", "phone")]
    assert found["write to jo [at] mail.com please"] == [("jo [at] mail.com", "email")]
    assert found["4539578763621486 4539578763621486"] == [("4539578763621486", "card")] * 2
    assert found["no data here"] == found["5 " * 4000] == []
    assert with_personal_data(docs.limit(0), field).count() == 0


def test_masked_texts(spark, field):
    docs = spark.createDataFrame([("mail é@x a@b.org or +1 (555) 010-2030!",), (None,), ("",)], "text string")
    assert [r.text for r in without_personal_data(docs, field).collect()] == ["mail é@x [email] or [phone]!", None, ""]


def test_field_on_unseen_examples(field):
    right, table = 0, examples(10, seed=5)
    for text, wanted in table:
        data, offsets = wordhash.buffer_of(pa.array([text]))
        words = Words.of(data, offsets)
        spans = field.spans(data, words) if len(words.starts) else []
        right += ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans) == wanted
    assert right >= 0.97 * len(table)


def test_documents_of_a_folder(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data_of_documents(spark, str(tmp_path)).collect():
        wanted = expected(TEXTS[row.doc_id] or "")
        listed = [":".join(map(str, f)) for f in wanted]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(f[0] == k for f in wanted) for k in KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) or not listed
