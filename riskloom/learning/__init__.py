"""Training and hyperparameter tuning for the three model families.

Every learner makes repeated passes over the data: tasks compute partial sums per partition, the sums are
shuffled and aggregated, and the models take one update step. All folds and candidates of a family share each pass,
so a full grid search takes as many passes as a single fit.
"""
