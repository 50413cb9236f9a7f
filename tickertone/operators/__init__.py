"""DataFrame -> DataFrame operators of the news-sentiment job."""
