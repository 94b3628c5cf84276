"""Sentiment analysis jobs based on smileys, words and reply delays."""
