"""Operations for preparing language-model training data: chat formatting, near-duplicate and
repeat removal, language identification, licence and URL rules, decontamination, mixing, sharding."""
