"""Tests for the training-data operators. All texts, chats, pages and insults are synthetic."""
