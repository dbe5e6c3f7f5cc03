"""Masked documents keep links, balances and countries, and nothing else."""

import hashlib
import hmac
import os

from dossier.operators.screening import flag_any
from dossier.plans.documents import documents_of, masked_documents_at

KEY = b"made up for the test"


def mask(kind: str, value: str | None, key: bytes = KEY) -> str | None:
    return value and hmac.new(key, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()


def test_masked_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = masked_documents_at(spark, folder, KEY)
    docs = documents_of(spark, folder).collect()
    wanted = sorted(
        (
            mask("customer", d.customerId) or "",
            sorted((mask("account", a.accountId), a.balance) for a in d.accounts),
            sorted((mask("address", a.addressId), a.country) for a in d.address),
        )
        for d in docs
    )
    rows = got.collect()
    assert sorted((r.maskedId or "", [tuple(a) for a in r.accounts], [tuple(a) for a in r.addresses]) for r in rows) == wanted
    assert flag_any(got, "addresses").where("linkToBVI").count() == flag_any(documents_of(spark, folder)).where("linkToBVI").count()
    for key in (b"x" * 100, None):
        other = {r.maskedId for r in masked_documents_at(spark, folder, key).select("maskedId").collect()} - {None}
        assert not other & {r.maskedId for r in rows}
    assert mask("customer", docs[0].customerId, b"x" * 100) != mask("customer", docs[0].customerId)
