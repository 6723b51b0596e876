"""Operations on text collections for language-model training data.

Nothing else in the library imports this subpackage.
"""
