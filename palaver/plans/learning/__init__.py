"""Machine learning jobs for topics, moods, writing styles and lexicons."""
