"""Text preprocessing for language-model training: web archives, cleaning, deduplication, token counts and packing.

Operators take a DataFrame of documents (an integer `doc_id` and a `text`) or of pages (`page_id`, `url`, `html`).
The input is evaluated more than once, so it must be deterministic, such as a stored table.
"""
