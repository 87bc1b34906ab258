{{word_count}}
