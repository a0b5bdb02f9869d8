import numpy as np
import tiktoken
from corpus import documents, nothing

from carestar.llm.packing import PATTERN, best_fit, pack_documents, tokenizer_ranks


def test_every_token_comes_back_in_order(spark):
    ranks = tokenizer_ranks()
    encode = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    spaced = [(100, "a  b  c　 　d  \n e"), (101, " lead"), (102, "tail ")]
    docs = documents(spark).where("doc_id not in (3, 5)").select("doc_id", "text").union(spark.createDataFrame(spaced, "doc_id long, text string"))
    end, pieces = max(ranks.values()) + 1, {}
    for row in pack_documents(docs, ranks, length=256).collect():
        ids, places = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(places) == 256 and (ids[row.cu_seqlens[-1] :] == end).all()
        for k, (low, high) in enumerate(zip(row.cu_seqlens, row.cu_seqlens[1:])):
            assert places[low:high].tolist() == list(range(high - low))
            pieces.setdefault(row.doc_ids[k], []).append((row.pieces[k], row.last_pieces[k], ids[low:high].tolist()))
    for doc in docs.collect():
        own = sorted(pieces[doc.doc_id])
        assert [last for _, last, _ in own] == [False] * (len(own) - 1) + [True]
        assert sum((ids for _, _, ids in own), []) == encode(doc.text or "") + [end]


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = np.array([6, 5, 4, 3, 2, 10, 7])
    packed = best_fit(lengths, 10)
    assert packed == [[5], [6, 3], [0, 2], [1, 4]]


def test_no_documents(spark):
    assert pack_documents(nothing(spark), {bytes([b]): b for b in range(256)}).isEmpty()
