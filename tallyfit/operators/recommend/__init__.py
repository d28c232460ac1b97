"""Collaborative filtering on a log of ``(user_id, movie_id, rating)`` rows."""
