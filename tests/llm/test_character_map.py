"""Token ids under a model with the usual character map, against the library."""

import os

import pytest

from bridgeledger.llm import wfst


@pytest.mark.parametrize("squeeze", [True, False])
def test_ids_equal_the_library(spark, tmp_path, squeeze):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as messages

    model = messages.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    rules = messages.NormalizerSpec()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    texts = ["ﬁne  Ａｂｃ ①½  ｶﾞ é é \x01\t\n 각 ™ …", " a ", "", None, "​", "  ", "Å ﷺ", "plain words"]
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    found = wfst.round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), str(path)).collect()
    for row in found:
        text = texts[row["doc_id"]]
        assert row["token_ids"] == (None if text is None else library.encode(text))
        assert row["text"] == (None if text is None else library.decode(row["token_ids"]))
