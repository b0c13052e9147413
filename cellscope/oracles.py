"""Reference DuckDB SQL per job name, collected from the plan modules.

Each statement runs over the tables registered as views under their own names
and states what the job of the same name returns.
"""

from cellscope.plans import dataset_jobs as d
from cellscope.plans import evaluation_jobs as e
from cellscope.plans import history_jobs as h

ORACLE_SQL = {
    "dataset_count": d.DATASET_COUNT_SQL,
    "class_distribution": d.CLASS_DISTRIBUTION_SQL,
    "class_weights": d.CLASS_WEIGHTS_SQL,
    "labelled_manifest": d.LABELLED_MANIFEST_SQL,
    "union_labelled_sources": d.LABELLED_MANIFEST_SQL,
    "filter_by_label": d.FILTER_BY_LABEL_SQL,
    "scan_image_files": d.SCAN_IMAGE_FILES_SQL,
    "filter_image_extensions": d.FILTER_IMAGE_EXTENSIONS_SQL,
    "class_index": d.CLASS_INDEX_SQL,
    "stratified_split": d.STRATIFIED_SPLIT_SQL,
    "split_summary": d.SPLIT_SUMMARY_SQL,
    "attach_class_weights": d.ATTACH_CLASS_WEIGHTS_SQL,
    "profile_cell_dataset": d.PROFILE_CELL_DATASET_SQL,
    "align_predictions": e.ALIGN_PREDICTIONS_SQL,
    "threshold_scores": e.THRESHOLD_SCORES_SQL,
    "confusion_matrix": e.CONFUSION_MATRIX_SQL,
    "binary_metrics": e.BINARY_METRICS_SQL,
    "log_loss": e.LOG_LOSS_SQL,
    "roc_auc": e.ROC_AUC_SQL,
    "invalid_scores": e.INVALID_SCORES_SQL,
    "unmatched_scores": e.UNMATCHED_SCORES_SQL,
    "evaluate_ensemble": e.EVALUATE_ENSEMBLE_SQL,
    "review_diagnoses": e.REVIEW_DIAGNOSES_SQL,
    "clean_training_history": h.CLEAN_TRAINING_HISTORY_SQL,
    "run_summary": h.RUN_SUMMARY_SQL,
    "best_checkpoint": h.BEST_CHECKPOINT_SQL,
    "diverged_runs": h.DIVERGED_RUNS_SQL,
    "overfitting_gap": h.OVERFITTING_GAP_SQL,
    "learning_curves": h.LEARNING_CURVES_SQL,
    "latest_run_status": h.LATEST_RUN_STATUS_SQL,
}
