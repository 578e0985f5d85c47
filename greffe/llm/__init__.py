"""Operators that prepare training data for language models.

=================  ===========================================================================
``extraction``     Main-text extraction from web pages, using a tree-structured element model
``quality``        Quality scoring, learned from trusted and unlabelled texts
``language``       Language identification, by family first and then within the family
``language_model`` Log-probabilities under an n-gram model with deleted interpolation
``jaccard``        Near-duplicate detection, using a chosen-path join on word shingles
``mixing``         Source mixing to target weights, using pivotal rounding
``packing``        Sequence packing for several context sizes, in balanced steps
``inner_products`` Exact top-k search by inner product
``neighbours``     Approximate nearest-neighbour search by cosine similarity
``warc``           Reading and writing sharded web archives
=================  ===========================================================================

``queries`` applies each operator to the tables in a data directory. Nothing else in the library depends on this package.
"""
