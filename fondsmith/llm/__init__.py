"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame and the names of its input columns. Other columns may have any
name. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
"""

from fondsmith.llm.bpe import decode_ids, encode_texts
from fondsmith.llm.embedding_dedup import cluster_embeddings
from fondsmith.llm.exact_dedup import drop_copies, mark_copies
from fondsmith.llm.html_text import extract_text
from fondsmith.llm.language import fit_languages, identify_languages
from fondsmith.llm.near_dedup import Similarity, cluster_near_copies, drop_near_copies
from fondsmith.llm.packing import pack_documents
from fondsmith.llm.quality import fit_quality, score_quality
from fondsmith.llm.token_files import TokenShard, read_token_files, write_token_files
from fondsmith.llm.toxicity import fit_toxicity, score_toxicity
from fondsmith.llm.vocabulary import Vocabulary

__all__ = [
    "Similarity",
    "TokenShard",
    "Vocabulary",
    "cluster_embeddings",
    "cluster_near_copies",
    "decode_ids",
    "drop_copies",
    "drop_near_copies",
    "encode_texts",
    "extract_text",
    "fit_languages",
    "fit_quality",
    "fit_toxicity",
    "identify_languages",
    "mark_copies",
    "pack_documents",
    "read_token_files",
    "score_quality",
    "score_toxicity",
    "write_token_files",
]
