"""Preparing text for language-model training: filtering, duplicate groups,
personal data, language, mixing, sharding, archives, tokens and vector search.

Every operator takes DataFrames and parameters and returns a DataFrame.
``queries`` applies them to the tables of a data folder."""
