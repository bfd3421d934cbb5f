import numpy as np
import pyarrow as pa

from shopshift.llm import sequence_model as model


def test_tokens_are_encoded_alike_however_many_are_looked_up_at_a_time(monkeypatch):
    texts = ["The cat and the dog", "", None, "a rare wordling and THE end", "dog"] * 3
    prints, _ = model.tokens(np.frombuffer(b"the cat and a dog", np.uint8))
    logs = np.log10(np.arange(1, len(prints) + 1) + model.ALPHA)
    vocabulary = model.Vocabulary(np.sort(prints), logs, np.sort(prints)[:3], np.linspace(0, 1, model.OWN_CLASS + model.ENDINGS), np.empty(0))
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(15)), "held_out": pa.array([False] * 15), "text": pa.array(texts)})
    whole = next(model._encode(iter([batch]), vocabulary))
    monkeypatch.setattr(model, "TOGETHER", 1)
    assert next(model._encode(iter([batch]), vocabulary)).equals(whole)
    assert whole.column("n_tokens").to_pylist()[:5] == [6, 1, 1, 7, 2]
    assert whole.column("n_known").to_pylist()[:5] == [6, 1, 1, 4, 2]
