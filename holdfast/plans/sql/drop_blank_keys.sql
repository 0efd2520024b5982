SELECT * FROM activity_labels
