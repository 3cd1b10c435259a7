import numpy as np
import pyarrow as pa

from fondsmith.llm.batches import Words, to_binary_array


def test_word_splitting_ignores_buffer_bytes_past_end_of_text():
    for trailing_byte in range(256):
        data = np.frombuffer(b"ab cd " + bytes([trailing_byte]), np.uint8)
        words = Words.of(
            to_binary_array(data, np.array([0, 6])).view(pa.large_string())
        )
        assert words.distinct.take(words.word).to_pylist() == ["ab", "cd"]
