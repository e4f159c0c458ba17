"""Dashboard queries over businesses, places, users, words and check-ins."""
