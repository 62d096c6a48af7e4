"""souk.llm: operators that turn raw documents into language-model training data.

  exact_dedup    groups of equal texts by composable polynomial fingerprints
  pii            spans of personal data: strict patterns plus boosted-tree candidates
  quality        document quality by histogram gradient-boosted trees
  toxicity       abusive terms found through misspellings, scored by their context
  packing        harmonic packing of token ids into fixed-length sequences
  token_store    token ids compressed per document with one shared dictionary
  credentials    leaked secrets, told from copied examples by who else has them
  neighbours     approximate nearest neighbours by NN-descent and graph search
  simhash        near-duplicate components of SimHash fingerprints by BK-trees
  subwords       SentencePiece encoding and decoding as a shortest path
  lexical        ranked lexical search by a dual tree of items and documents
  jaccard        documents that share most of their word n-grams, by prefix trees
  alignment      where the tokens of two vocabularies line up
  jobs           each operator over the stored tables
"""
