"""Preparation of training text at scale: near duplicates, licences, tokens, toxicity, mixing, chat formats."""
