SELECT * FROM ${api_posts_merge}
