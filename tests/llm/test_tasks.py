"""How batches of texts are cut up inside a task."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm.tasks import iter_text_chunks, iter_text_slices


@settings(deadline=None, database=None)
@given(st.lists(st.text()), st.integers(1, 200))
def test_slices_hold_every_text_once_and_only_a_single_one_is_too_large(texts, size):
    runs = [texts[run] for run in iter_text_slices(pa.array(texts, pa.string()), size)]
    assert sum(runs, []) == texts
    assert all(len(run) == 1 or len("".join(run).encode()) <= size for run in runs)


@settings(deadline=None, database=None)
@given(st.text("aé日🧬 \n"), st.integers(1, 9))
def test_portions_split_no_word(text, size):
    parts = [
        part[0].as_py()
        for part in iter_text_chunks(pa.array(["before", text])[1:], size)
    ]
    assert "".join(parts) == text
    assert [word for part in parts for word in part.split()] == text.split()
