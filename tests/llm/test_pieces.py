"""SentencePiece ids and texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

from sentencepiece import SentencePieceProcessor

from cargolake.llm.piece_codec import PIECE_MODEL, BacktrackingPieces, PieceVocabulary, encode_pieces, model_file, piece_codec, piece_round_trip_job

# Made-up parts of texts: letters that merge, spaces in runs, line ends, bytes without a piece, and names of special pieces.
PARTS = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "é", "中", "😀", "▁", "\0", "0", "12", "ABC", ".", "...", "==", "ß", "́", "<s>", "<0x41>", "　", "x" * 5, " " * 17, "er", "tion"]


def test_every_document_encodes_and_decodes_as_the_library_does(docs, texts, nothing):
    library = SentencePieceProcessor(model_proto=model_file(PIECE_MODEL))
    expected = library.encode([t or "" for t in texts])
    found = {r.doc_id: (r.pieces, r.decoded) for r in encode_pieces(docs, ["doc_id"], model_file(PIECE_MODEL)).collect()}
    assert found == {n: (ids, library.decode(ids)) for n, ids in enumerate(expected)}
    assert encode_pieces(nothing, ["doc_id"], model_file(PIECE_MODEL)).collect() == []


def test_random_texts_encode_and_decode_as_the_library_does():
    rng, model = random.Random(5), model_file(PIECE_MODEL)
    library, codec = SentencePieceProcessor(model_proto=model), piece_codec(model)
    made_up = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(5000)] + ["a" * 5000, " " * 3000, "ab" * 3000]
    expected = library.encode(made_up)
    ids, decoded = codec(made_up)
    assert ids.to_pylist() == expected
    assert decoded.to_pylist() == library.decode(expected)


def test_steps_back_lead_to_the_pieces_of_merging():
    """Runs of spaces and of letters, where the longest piece is often the wrong one."""
    encoder, rng = BacktrackingPieces(PieceVocabulary(model_file(PIECE_MODEL))), random.Random(9)
    for _ in range(2000):
        text = "".join(rng.choices(["▁", "▁▁▁", "s", "t", "er", "ing", "tr", "ess"], k=rng.randint(1, 12)))
        assert encoder._run(text) == encoder.merged(text)


def test_digests_of_the_round_trip(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_proto=model_file(PIECE_MODEL))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {(n, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for n, ids in enumerate(library.encode([t or "" for t in texts]))}
    assert set(map(tuple, piece_round_trip_job(spark, str(tmp_path)).collect())) == expected
